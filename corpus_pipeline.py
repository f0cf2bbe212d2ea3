"""Cleans a document corpus and packs it into training sequences.

Each stage takes (spark, docs, root) and works on everything the stage before it
kept. `docs` has the columns of the `documents` table, and all stages but the
last return them; the last gives every document piece its place in a sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import packing, passages, personal_data, simhash, toxicity
from tillroll.session import scratch_path

# Repeated passages are cut if they have more than fifty words.
PASSAGE_WORDS = 51
SEQUENCE_TOKENS = 1024


def _with_length(docs: DataFrame) -> DataFrame:
    """`docs` with n_chars counted anew, after its texts have changed."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", length)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes documents that a classifier, trained on the corpus's labels, calls toxic."""
    model = toxicity.train_from_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-equal fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that an earlier document holds too; their first copy stays."""
    return _with_length(passages.drop_repeats(docs, PASSAGE_WORDS, unit="words"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data in texts by its kind."""
    return _with_length(personal_data.redact(docs, personal_data.train_classifier(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenizes the texts and gives each piece its place in a sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.tokenized_pieces(docs, tokenizer, capacity=SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the `documents` table; each result is stored before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
