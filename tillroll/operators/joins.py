"""Join helpers that keep the largest tables from being shuffled.

Adaptive execution turns a join into a broadcast join once a side turns out
small, but by then the big side's shuffle has usually been written already.
When a filter side is derived from a small input (orphan keys, a feed batch's
ids, the orders a batch touches), its size in bytes is checked first and only
then broadcast; beyond the bound both sides are shuffled and each task hashes its
keys, so the big side is never sorted and needs no memory. The number of tasks
follows the size of the key set, so a task's share stays the same. The smallest and
largest key also become a range filter on the big side, so Parquet statistics
skip the row groups that cannot match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Key sets up to this size are broadcast; each key counts its text and a fixed overhead.
MAX_BROADCAST_BYTES = 64 << 20
KEY_OVERHEAD_BYTES = 24
# Larger key sets are dealt over tasks that hold about this much each.
TASK_KEY_BYTES = 16 << 20


def key_stats(on: str) -> list[Column]:
    """Aggregates that describe a distinct key set: its bytes, smallest and largest key."""
    text_bytes = F.coalesce(F.octet_length(F.col(on).cast("string")), F.lit(0))
    return [
        F.coalesce(F.sum(text_bytes + KEY_OVERHEAD_BYTES), F.lit(0)).alias("bytes"),
        F.min(on).alias("lo"),
        F.max(on).alias("hi"),
    ]


def hashed(keys: DataFrame) -> DataFrame:
    """`keys` as the side of a join that each task holds as a hash table.

    Meant for at most one row per key: shuffling then deals them evenly. The other
    side streams past, so neither its size nor a key on many of its rows takes memory.
    """
    return keys.hint("shuffle_hash")


def dealt(rows: DataFrame, on: str, size: int) -> DataFrame:
    """`rows` of `size` bytes dealt by `on` over tasks that hold about TASK_KEY_BYTES each.

    A join with them, and steps by the same key after it, take over this number of
    tasks. Few rows are left as they are.
    """
    if size <= MAX_BROADCAST_BYTES:
        return rows
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-size // TASK_KEY_BYTES)), on)


def _sized(keys: DataFrame, on: str, stats: Row | None) -> DataFrame:
    small = stats is None or stats["bytes"] <= MAX_BROADCAST_BYTES
    return F.broadcast(keys) if small else hashed(dealt(keys, on, stats["bytes"]))


def _in_range(table: DataFrame, on: str, stats: Row | None) -> DataFrame:
    if stats is None or stats["lo"] is None:
        return table
    return table.where(F.col(on).between(F.lit(stats["lo"]), F.lit(stats["hi"])))


def semi_join_sized(big: DataFrame, keys: DataFrame, on: str, stats: Row | None) -> DataFrame:
    """`big` rows whose `on` is among the distinct `keys`, whose `key_stats` are known.

    `stats` is None for an empty key set.
    """
    return _in_range(big, on, stats).join(_sized(keys, on, stats), on, "left_semi")


def semi_join_by_keys(big: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """`big` rows whose `on` is among `keys`.

    The key set is measured first, which decides between a map-only broadcast
    join and a shuffled one. Key sets here are deterministic (no sampling), so
    evaluating one twice gives the same keys.
    """
    distinct = keys.select(on).distinct()
    return semi_join_sized(big, distinct, on, distinct.agg(*key_stats(on)).first())


def known_keys(rows: DataFrame, table: DataFrame, on: str, flag: str) -> DataFrame:
    """The distinct `on` keys of `rows` that `table` has too, with a true column `flag`.

    Meant to be joined back to `rows`: it is marked for broadcast when small, so a
    small `rows` shuffles neither side and a key on many rows stays spread out.
    """
    keys = rows.select(on).where(F.col(on).isNotNull()).distinct()
    stats = keys.agg(*key_stats(on)).first()
    known = semi_join_sized(table.select(on), keys, on, stats).distinct()
    return _sized(known.withColumn(flag, F.lit(True)), on, stats)


def with_flag(rows: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    """`rows` with a column `flag`: whether `on` is among the distinct `keys`.

    The keys are measured first, so `rows` are only shuffled for a large key set.
    """
    marked = _sized(keys.withColumn(flag, F.lit(True)), on, keys.agg(*key_stats(on)).first())
    return rows.join(marked, on, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
