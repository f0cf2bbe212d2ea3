"""SimHash near-duplicates: fingerprints of word shingles linked by a few differing bits.

Texts are lower-cased (A-Z), cut at ASCII white space and hashed by shingles;
a fingerprint bit is the majority vote of the shingles' hash bits. Two
fingerprints are near when at most `max_bits` bits differ.

Near pairs are found exactly. The 64 bits are cut into blocks; two near
fingerprints agree in all blocks but `max_bits`, so each choice of that many
agreeing blocks is a key that brings candidates together. Within a key, a pivot
table holds every fingerprint's Hamming distances to fixed reference
fingerprints. By the triangle inequality a pair whose distances to any
reference differ by more than `max_bits` cannot be near: rows are sorted by the
first distance so that only a short window is visited, the other distances
discard most of the rest, and the survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.components import connected_components, merge_roots
from tillroll.llm.texts import stored, text_slices, utf8_texts

# Fixed reference fingerprints of the pivot table.
PIVOTS = np.random.default_rng(2024).integers(0, 2**64, 12, dtype=np.uint64)
# A key's fingerprints are compared in blocks of about this many.
BLOCK_ROWS = 2048
# For each byte value, eight byte lanes that hold its bits.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of one text; 0 when it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    n = max(len(words) - shingle_words + 1, 1)
    spans = zip((ends - sizes)[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    lanes = _LANES[hashes.view(np.uint8).reshape(n, 8)]
    # Byte lanes hold sums up to 255, so add that many rows at a time.
    sums = np.add.reduceat(lanes, np.arange(0, n, 255), axis=0).view(np.uint8)
    votes = sums.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """`docs` with `bits`, the fingerprint as a signed long, in place of the text."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in utf8_texts(part)], np.uint64)
            yield part.drop_columns(["text"]).append_column("bits", pa.array(bits.view(np.int64)))

    source = docs.select(*(c for c in docs.columns if c != "text"), "text")
    return source.mapInArrow(compute, StructType([*source.drop("text").schema, StructField("bits", LongType())]))


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all near fingerprints of the distinct column `bits`.

    Enough links to keep every near pair connected, not all pairs of a group.
    """
    total = prints.count()
    blocks = max_bits + 1
    while total * 2.0 ** (-64 * (blocks - max_bits) / blocks) > 64 and blocks < 12:
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    keys = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.xxhash64(F.col("bits").bitwiseAND(F.lit(signed)), F.lit(len(keys))))
    keyed = prints.select("bits", F.explode(F.array(*keys)).alias("key"))
    # A crowded key is cut into slots, and every pair of slots meets in a cell of its own.
    crowded = (
        keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS)
        .select("key", F.ceil(F.col("count") / BLOCK_ROWS).alias("slots"))
    )
    slots = F.coalesce("slots", F.lit(1))
    slot = F.pmod(F.xxhash64("bits", F.lit("slot")), slots)
    cells = (
        keyed.join(crowded, "key", "left")
        .select("bits", "key", slot.alias("slot"), F.explode(F.sequence(F.lit(0).cast("long"), slots - 1)).alias("other"))
        .select("bits", F.xxhash64("key", F.least("slot", "other"), F.greatest("slot", "other")).alias("cell"))
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, bits in _whole_cells(batches):
            a, b = _near_forest(cell, bits, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def _whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroups sorted batches so that no cell is cut."""
    cell, bits = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        cell = np.concatenate([cell, batch.column("cell").to_numpy()])
        bits = np.concatenate([bits, batch.column("bits").to_numpy()])
        cut = int(np.searchsorted(cell == cell[-1], True)) if len(cell) else 0
        if cut:
            yield cell[:cut], bits[:cut]
            cell, bits = cell[cut:], bits[cut:]
    if len(cell):
        yield cell, bits


def _near_forest(cell: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of the near pairs within each cell."""
    values = bits.view(np.uint64)
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], cell))
    cell, values, table = cell[order], values[order], table[order]
    roots = np.arange(len(cell))
    left = roots.copy()
    step = 0
    while True:
        step += 1
        left = left[left + step < len(cell)]
        right = left + step
        # Later rows of the cell lie even further off in the first distance.
        open_ = (cell[left] == cell[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left = left[open_]
        if not len(left):
            break
        right = left + step
        kept = np.abs(table[left, 1:4] - table[right, 1:4]).max(axis=1) <= max_bits
        a, b = left[kept], right[kept]
        kept = np.abs(table[a] - table[b]).max(axis=1) <= max_bits
        a, b = a[kept], b[kept]
        near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        merge_roots(roots, a[near], b[near])
    tied = np.flatnonzero(roots != np.arange(len(roots)))
    signed = values.view(np.int64)
    return signed[tied], signed[roots[tied]]


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that a chain of near fingerprints
    reaches, the document's own included. Documents without words (null, empty
    or blank text) share fingerprint zero and are linked like any other. An
    empty table gives no rows; columns other than doc_id and text are ignored.
    Each row of a repeated doc_id gets its own result row; null doc_ids stay
    null and never name a component that has another id. Texts of any length are
    read whole, a few at a time.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    rooted = _rooted(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), max_bits)
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(names, "root").select("bits", "component_id")
    return prints.join(classes, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """`distinct` fingerprints with `root`, which names their group."""
    roots = connected_components(near_links(distinct.select("bits"), max_bits))
    return distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group of `docs`: the one with the smallest doc_id.

    Rows that repeat a doc_id with unrelated texts are in different groups, and
    each group keeps its own. Rows without a doc_id cannot be told apart and are
    never removed.
    """
    text_key = F.xxhash64("text")
    prints = stored(fingerprints(docs.select("doc_id", text_key.alias("text_key"), "text"), shingle_words), "fingerprints")
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    rooted = _rooted(prints.groupBy("bits").agg(F.min(named).alias("first")), max_bits)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).where("first is not null")
    kept = stored(kept.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_text")), "kept")
    same = (F.col("doc_id") == F.col("kept_id")) & (F.col("text_key") == F.col("kept_text"))
    copies = prints.join(kept, same, "left_semi").groupBy("doc_id", "text_key").count().where("count > 1")
    out = docs.join(kept, (docs["doc_id"] == kept["kept_id"]) & (text_key == kept["kept_text"]), "left_semi")
    if not copies.isEmpty():
        out = out.dropDuplicates(["doc_id", "text"])
    return out.unionByName(docs.where("doc_id is null"))
