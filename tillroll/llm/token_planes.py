"""Token ids on disk as compressed byte planes.

Ids are laid out in fixed-size blocks. Within a block, all lowest bytes come
first, then all second bytes and so on: the high planes are nearly constant and
compress to almost nothing. Each plane is compressed with zstandard.

A stored corpus is a folder of two Parquet tables, so that any store Spark can
write to can hold it and a failed task leaves nothing half written:

* `chunks`: part, chunk, doc_ids, sizes (ids of each document), n_ids, and
  `planes`, the compressed planes of the chunk's blocks in order. Chunks hold
  whole documents; (part, chunk) order is ascending doc_id.
* `index`: part, chunk, start (ids before the chunk) and n_ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import text_slices
from tillroll.llm.tokens import word_encoder

BLOCK_IDS = 1 << 16
PLANES = 4
# A chunk is closed after the document that brings it to this many ids.
CHUNK_IDS = 1 << 18


def compress_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """The compressed byte planes of each block of unsigned 32-bit ids."""
    pack = zstandard.ZstdCompressor(level=level).compress
    blocks = (ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, PLANES) for at in range(0, len(ids), BLOCK_IDS))
    return [pack(np.ascontiguousarray(block[:, k]).tobytes()) for block in blocks for k in range(PLANES)]


def restore_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that compress_planes was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = []
    for at in range(0, len(planes), PLANES):
        columns = [np.frombuffer(unpack(p), np.uint8) for p in planes[at : at + PLANES]]
        blocks.append(np.stack(columns, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encodes every text, closes it with `end_id` and stores the ids under `path`.

    Documents are stored in ascending doc_id, null ids first; a null text is
    empty. Rows that share a doc_id follow each other in any order, and each is stored.
    An empty table stores nothing; other columns are ignored. `path` must be a new folder.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            sizes = [len(ids) // 4 for ids in held]
            planes = compress_planes(np.frombuffer(b"".join(held), "<u4"))
            row = {"part": part, "chunk": chunk, "doc_ids": doc_ids, "sizes": sizes, "n_ids": sum(sizes), "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for rows in text_slices(batches):
            schema = schema or pa.schema([
                ("part", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(rows.schema.field("doc_id").type)),
                ("sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary())),
            ])
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text")), strict=True):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(ids) + 4
                if size >= 4 * CHUNK_IDS:
                    yield close()
                    doc_ids, held, size, chunk = [], [], 0, chunk + 1
        if held:
            yield close()

    # Texts are shuffled once, in ranges of doc_id, so that parts follow each other.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    columns = f"part int, chunk int, doc_ids array<{kind}>, sizes array<bigint>, n_ids long, planes array<binary>"
    ordered.mapInArrow(store, columns).write.option("compression", "none").parquet(f"{path}/chunks")

    chunks = docs.sparkSession.read.parquet(f"{path}/chunks").select("part", "chunk", "n_ids")
    # One row for each part, so this window over all of them stays small.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))
    chunks.join(parts, "part").select("part", "chunk", start.alias("start"), "n_ids").write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every stored document.

    `start` counts the ids of all documents before it; `ids` are little-endian
    unsigned 32-bit integers, the end id included.
    """
    return _documents(spark, path, digest=False)


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, read from the planes."""
    return _documents(spark, path, digest=True)


def _documents(spark: SparkSession, path: str, digest: bool) -> DataFrame:
    chunks = spark.read.parquet(f"{path}/chunks").drop("n_ids")
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    last = "ids_crc32 long" if digest else "ids binary"

    def restore(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("start", "sizes", "planes")}
                sizes = np.array(row["sizes"], np.int64)
                data, ends = restore_planes(row["planes"]).tobytes(), np.cumsum(sizes)
                bodies = (data[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), sizes.tolist(), strict=True))
                values = pa.array(map(zlib.crc32, bodies), pa.int64()) if digest else pa.array(bodies, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(row["start"] + ends - sizes), pa.array(sizes), values],
                    ["doc_id", "start", "n_tokens", "ids_crc32" if digest else "ids"],
                )

    index = spark.read.parquet(f"{path}/index").select("part", "chunk", "start")
    return chunks.join(index, ["part", "chunk"]).mapInArrow(
        restore, f"doc_id {kind}, start long, n_tokens long, {last}"
    )
