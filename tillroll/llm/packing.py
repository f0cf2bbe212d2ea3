"""Best-fit-decreasing packing of tokenized documents into fixed-length sequences.

Documents are tokenized, closed by an end id and, only where longer than a
sequence, cut into full pieces with the shorter one first. Best-fit decreasing
then places pieces, longest first, each into the open sequence with the least
room that holds it. That choice depends on lengths alone, and at most
`capacity` different ones exist, so the placement is computed from how many
pieces have each length: a segment tree over remaining room finds the tightest
open sequences, and equal pieces are placed as one run. Each piece then looks up
its place by its number among the pieces of its length, so neither pieces nor
sequences ever pass through one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.texts import stored, text_slices
from tillroll.llm.tokens import word_encoder

# Pieces of one length are numbered in slots of about this many.
SLOT_ROWS = 100_000


class TightestRoom:
    """Segment tree over remaining room: which amounts have open sequences."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def at_least(self, room: int) -> int | None:
        """The smallest open amount that is not below `room`."""
        node = room + self.leaves
        while not self.open[node]:
            while node % 2:  # a right child: nothing further right below its parent
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None  # past the last leaf of this level
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def place_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Runs (length, first, last, sequence, each, offset) of best-fit decreasing.

    Piece number n of its length, first <= n < last, is the (n - first) % each-th
    piece from `offset` of sequence `sequence + (n - first) // each`.
    """
    tree, rooms, runs, opened = TightestRoom(capacity), {}, [], 0

    def leave(room: int, sequence: int, number: int) -> None:
        if number and room:
            rooms.setdefault(room, []).append((sequence, number))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        done, count = 0, counts[length]
        while done < count:
            room = tree.at_least(length)
            if room is None:
                room, sequence = capacity, opened
                number = -(-(count - done) // (capacity // length))
                opened += number
            else:
                sequence, number = rooms[room].pop()
                if not rooms[room]:
                    tree.mark(room, False)
            each = room // length
            filled = min(number, (count - done) // each)
            rest = 0 if filled == number else (count - done) % each
            if filled:
                runs.append((length, done, done + filled * each, sequence, each, capacity - room))
                leave(room - each * length, sequence, filled)
            done += filled * each
            if rest:
                runs.append((length, done, done + rest, sequence + filled, rest, capacity - room))
                leave(room - rest * length, sequence + filled, 1)
                done += rest
            untouched = number - filled - bool(rest)
            leave(room, sequence + filled + bool(rest), untouched)
    return runs


def cut_ids(ids: bytes, capacity: int) -> list[tuple[int, int]]:
    """(start, length) in ids of a document's pieces: all full but the first."""
    n = len(ids) // 4
    first = n if n <= capacity else n % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, keep_ids: bool = False
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document's pieces.

    A null text is empty and has the end id only. `ids` are little-endian
    unsigned 32-bit integers. Other columns are ignored.
    """
    end = end_id.to_bytes(4, "little")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in text_slices(batches):
            rows = []
            for i, ids in enumerate(encoder.encode(part.column("text"))):
                ids += end
                for piece, (start, length) in enumerate(cut_ids(ids, capacity)):
                    body = ids[4 * start : 4 * (start + length)]
                    rows.append((i, piece, start, length, zlib.crc32(body), body))
            at, piece, start, length, crc, body = zip(*rows, strict=True)
            columns = [
                part.column("doc_id").take(pa.array(at)), pa.array(piece, pa.int32()),
                *(pa.array(c, pa.int64()) for c in (start, length, crc)), *[pa.array(body, pa.binary())] * keep_ids,
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """`pieces` with sequence_id and offset: their places in as few sequences as best fit needs.

    `pieces` has doc_id, piece, start, ids_crc32 and length, which is 1 to
    `capacity`. Offsets leave no gap from 0. Repeated pieces each get a place. An empty
    table gives no rows.
    """
    pieces = stored(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = place_lengths(counts, capacity)
    slots = -(-max(counts.values(), default=1) // SLOT_ROWS)
    slotted = pieces.withColumn("_slot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slots)))
    before = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = slotted.groupBy("length", "_slot").count().select(
        "length", "_slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("length", "_slot").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = (
        slotted.withColumn("_row", F.row_number().over(within) - 1).join(sizes, ["length", "_slot"])
        .withColumn("_number", F.col("_before") + F.col("_row"))
    )
    names = ["length", "_first", "_last", "_sequence", "_each", "_offset"]
    # One row for each run: bounded by the number of lengths, not by the corpus.
    held = pa.table([pa.array([run[i] for run in runs], pa.int64()) for i in range(len(names))], names)
    table = F.broadcast(pieces.sparkSession.createDataFrame(held))
    rank = F.col("_number") - F.col("_first")
    return (
        numbered.join(table, "length").where("_number >= _first and _number < _last")
        .select(
            *pieces.columns,
            (F.col("_sequence") + F.floor(rank / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + rank % F.col("_each") * F.col("length")).alias("offset"),
        )
    )
