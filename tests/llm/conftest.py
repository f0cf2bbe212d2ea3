"""Small document tables built by the tests; their texts are made up."""

import pytest

ODD_TEXTS = [None, "", "  \n\t ", "one", "Same words here again today", "same words here AGAIN today", "long " * 5000]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table from texts, with extra columns whose names the library uses itself."""

    def make(texts, first_id=1):
        rows = [(first_id + i, t, "x", i, "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string, n_chars long, spans string")

    return make


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null, empty, blank, repeated and very long texts, a repeated row and a row without id."""
    table = documents(ODD_TEXTS)
    return table.unionByName(table.where("doc_id = 5")).unionByName(documents(["no id"]).selectExpr("cast(null as long) doc_id", "text", "row", "n_chars", "spans"))
