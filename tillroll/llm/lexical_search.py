"""Ranked term search: the whole corpus is scored for every item, term owner by term owner.

The inverted index is cut into blocks of documents. Each term belongs to one
owner, rare terms to the first and common ones to the last. An item travels past
the owners in turn as one bundle per block, which carries the item's terms and
a sparse accumulator of document scores; at each owner it meets that owner's
posting lists for its block (a cogroup) and adds their integer contributions.

After an owner, the tenth-best score of an item so far is a bar that no final
result can lie below. Accumulators that can't reach the bar with all that the
remaining owners may still add are dropped, so common words add little work and
no result is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import stored, text_slices, utf8_texts

# A term's owner follows from the share of documents that hold it.
OWNER_SHARES = (0.001, 0.01, 0.1)
# Documents of a block, and items that meet its lists in one task.
BLOCK_DOCS = 8_192
TEAM_ITEMS = 256
# Item terms up to this size are sent to the tasks that read documents, which then index no others.
MAX_TERM_BYTES = 32 << 20
# No occurrences of a term in a document count for more than this, times the term's weight.
MAX_SHARE = 1_000_000

# What a bundle carries from owner to owner, beside its documents and their scores.
_CARRIED = ["block", "team", "item", "terms"]
_TERMS = "array<struct<term:string,weight:bigint,owner:int>>"
_BREAKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters; only A-Z are lower-cased."""
    return text.translate(_BREAKS).lower().split()


def _item_terms(items: DataFrame) -> DataFrame:
    """Rows (item_id, item, term, uses) of the distinct items; `item` tells apart texts of one id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = [Counter(terms_of(text)) for text in utf8_texts(batch)]
            owner = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
            columns = [
                *batch.select(["item_id", "item"]).take(pa.array(owner)).columns,
                pa.array([t for c in counts for t in c], pa.binary()).cast(pa.string()),
                pa.array([n for c in counts for n in c.values()], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "item", "term", "uses"])

    kind = items.schema["item_id"].dataType.simpleString()
    named = items.select("item_id", "text", F.xxhash64("item_id", "text").alias("item")).distinct()
    return named.mapInArrow(run, f"item_id {kind}, item long, term string, uses long")


def _index(docs: DataFrame, wanted: frozenset[bytes] | None) -> DataFrame:
    """Posting lists by block: (block, term, docs, counts), and one row without term per block.

    `docs` numbers a block's documents from 0. The row without term has their
    doc_ids and lengths in terms (in `counts`).
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        lists: dict[bytes, tuple[list[int], list[int]]] = {}
        names: list[pa.Array] = []
        lengths: list[int] = []

        def finished() -> pa.RecordBatch:
            rows = [None, *(term.decode() for term in lists)]
            numbers = [range(len(lengths)), *(found[0] for found in lists.values())]
            counts = [lengths, *(found[1] for found in lists.values())]
            ids = pa.concat_arrays(names).cast(pa.int64()).to_pylist()
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([block] * len(rows), pa.int64()), pa.array(rows, pa.string()),
                    pa.array(map(list, numbers), pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32())),
                    pa.array([ids] + [None] * len(lists), pa.list_(pa.int64())),
                ],
                ["block", "term", "docs", "counts", "doc_ids"],
            )

        for batch in text_slices(batches):
            names.append(batch.column("doc_id"))
            for text in utf8_texts(batch):
                found = terms_of(text)
                counts = Counter(found if wanted is None else filter(wanted.__contains__, found))
                for term, count in counts.items():
                    docs_of, counts_of = lists.setdefault(term, ([], []))
                    docs_of.append(len(lengths))
                    counts_of.append(count)
                lengths.append(len(found))
            if len(lengths) >= BLOCK_DOCS:
                yield finished()
                block += 1
                lists, names, lengths = {}, [], []
        if lengths:
            yield finished()

    return docs.select("doc_id", "text").mapInArrow(
        run, "block long, term string, docs array<int>, counts array<int>, doc_ids array<long>"
    )


def _add_lists(bundles: pa.Table, lists: pa.Table, documents: int, terms: int) -> pa.Table:
    """The bundles of a block after one owner has added its lists' contributions."""
    if not bundles.num_rows:
        empty = {"docs": pa.list_(pa.int32()), "scores": pa.list_(pa.int64()), "doc_ids": pa.list_(pa.int64())}
        return pa.table([*(bundles.column(c) for c in _CARRIED), *(pa.array([], t) for t in empty.values())], [*_CARRIED, *empty])
    held = {term: at for at, term in enumerate(lists.column("term").to_pylist())}
    columns = {c: lists.column(c).combine_chunks() for c in ("docs", "counts", "doc_ids")}

    def entry(column: str, term: str | None) -> np.ndarray:
        return columns[column][held[term]].values.to_numpy().astype(np.int64)

    # A document's length, set against the mean, damps its counts.
    norms = 100 - 75 + 75 * entry("counts", None) * documents // terms
    shares: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    docs, scores = (bundles.column(c).combine_chunks() for c in ("docs", "scores"))
    kept, totals = [], []
    due = zip(*(bundles.column(c).to_pylist() for c in ("now", "rest", "bar")), strict=True)
    for at, (now, rest, bar) in enumerate(due):
        sums = np.zeros(len(norms), np.int64)
        sums[docs[at].values.to_numpy()] = scores[at].values.to_numpy()
        for name in (term["term"] for term in now):
            if name in held and name not in shares:
                rows, tf = entry("docs", name), entry("counts", name)
                shares[name] = rows, 1_000_000_000 * tf // (1000 * tf + 8 * norms[rows])
        for term in now:
            if term["term"] in shares:
                rows, share = shares[term["term"]]
                sums[rows] += term["weight"] * share
        kept.append(np.flatnonzero((sums > 0) & (sums + rest >= bar)))
        totals.append(sums[kept[-1]])
    ends = pa.array(np.cumsum([0, *map(len, kept)]), pa.int32())
    flat = np.concatenate(kept)
    names = columns["doc_ids"][held[None]].values.take(pa.array(flat))
    found = [pa.ListArray.from_arrays(ends, v) for v in (pa.array(flat.astype(np.int32)), pa.array(np.concatenate(totals)), names)]
    return pa.table([*(bundles.column(c) for c in _CARRIED), *found], [*_CARRIED, "docs", "scores", "doc_ids"])


def _past_owner(
    bundles: DataFrame, bars: DataFrame | None, lists: DataFrame, owner: int, documents: int, terms: int
) -> DataFrame:
    """All bundles after the owner's lists have been added, without documents that can't reach the bar."""
    later = F.filter("terms", lambda t: t.owner > owner)
    rest = F.aggregate(later, F.lit(0).cast("long"), lambda total, t: total + MAX_SHARE * t.weight)
    barred = bundles.withColumn("bar", F.lit(0).cast("long")) if bars is None else bundles.join(bars, "item", "left")
    due = barred.select(
        *_CARRIED, "docs", "scores", F.coalesce("bar", F.lit(0)).alias("bar"), rest.alias("rest"),
        F.filter("terms", lambda t: t.owner == owner).alias("now"),
    )
    schema = f"block long, team long, item long, terms {_TERMS}, docs array<int>, scores array<long>, doc_ids array<long>"

    def add(some: pa.Table, held: pa.Table) -> pa.Table:
        return _add_lists(some, held, documents, terms)

    lists = lists.toDF(*lists.columns)  # new column identities: both sides start from the index
    return due.groupBy("block", "team").cogroup(lists.groupBy("block", "team")).applyInArrow(add, schema)


def _bars(bundles: DataFrame, limit: int) -> DataFrame:
    """(item, bar): the `limit`-th best score so far of each item that has as many documents."""
    best = F.slice(F.sort_array("scores", asc=False), 1, limit)
    order = Window.partitionBy("item").orderBy(F.desc("bar"))
    ranked = bundles.select("item", F.explode(best).alias("bar")).withColumn("place", F.row_number().over(order))
    # The first filter lets Spark cut the rows before it shuffles them.
    return ranked.where(F.col("place") <= limit).where(F.col("place") == limit).select("item", "bar")


def _small_set(terms: DataFrame) -> frozenset[bytes] | None:
    """The distinct terms, or None if they are too large to send to every task."""
    distinct = terms.select("term").distinct()
    if (distinct.agg(F.sum(F.octet_length("term"))).first()[0] or 0) > MAX_TERM_BYTES:
        return None
    return frozenset(distinct.toArrow().column("term").cast(pa.binary()).to_pylist())


def search(docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """The `limit` best documents of every item: item_id, rank, doc_id, score.

    `docs` has doc_id (a whole number) and text, `items` item_id and text. A document scores, for
    each occurrence of a term in the item, the term's weight times a share that
    grows with its count in the document and shrinks with the document's length.
    All scores are integers; equal ones rank by ascending doc_id, nulls last.
    Only scores above 0 count, so an item may have fewer documents or none.

    Null and empty texts have no terms. Texts of any length are read whole.
    Repeated document rows are documents of their own; item rows that agree in
    id and text are one item, and texts that share an id are ranked separately.
    An empty table on either side gives no rows; other columns are ignored.
    """
    wanted = stored(_item_terms(items), "item-terms")
    index = stored(_index(docs, _small_set(wanted)), "index")
    blocks = index.where("term is null")
    length = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    filled = F.size(F.filter("counts", lambda n: n > 0))
    documents, terms = blocks.agg(F.coalesce(F.sum(filled), F.lit(0)), F.coalesce(F.sum(length), F.lit(0))).first()

    # Weights and owners follow from the number of documents that hold a term.
    held = index.where("term is not null").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * documents).cast("int") for share in OWNER_SHARES)
    teams = -(-wanted.select("item").distinct().count() // TEAM_ITEMS)
    entry = F.struct("term", (F.col("uses") * weight).alias("weight"), owner.alias("owner"))
    plans = stored(
        wanted.join(held, "term").groupBy("item_id", "item").agg(F.collect_list(entry).cast(_TERMS).alias("terms"))
        .withColumn("team", F.pmod("item", F.lit(max(teams, 1)))),
        "item-plans",
    )
    needs = plans.select("team", F.explode("terms").alias("t")).select("team", "t.term", "t.owner").distinct()
    seats = blocks.withColumn("team", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(teams, 1) - 1).cast("long"))))
    bundles = seats.select("block", "team").join(plans.drop("item_id"), "team").select(
        *_CARRIED, F.array().cast("array<int>").alias("docs"), F.array().cast("array<bigint>").alias("scores")
    )
    bars = None
    for number in range(len(OWNER_SHARES) + 1):
        lists = index.join(needs.where(F.col("owner") == number), "term").select(*seats.columns)
        bundles = stored(_past_owner(bundles, bars, lists.unionByName(seats), number, documents, terms), "bundles")
        bars = _bars(bundles, limit)

    order = Window.partitionBy("item").orderBy(F.desc("found.scores"), F.asc_nulls_last("found.doc_ids"))
    ranked = (
        bundles.select("item", F.explode(F.arrays_zip("scores", "doc_ids")).alias("found"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    )
    return ranked.join(plans.select("item", "item_id"), "item").select(
        "item_id", "rank", F.col("found.doc_ids").alias("doc_id"), F.col("found.scores").alias("score")
    )
