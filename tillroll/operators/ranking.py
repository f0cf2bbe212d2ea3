"""Global positions, quantile tiles and prefix sums without a single-task window.

``ntile().over(Window.orderBy(...))`` moves every row into one task. Here the
rows are range-partitioned on the full sort key (which must end in a unique
tie-breaker, so one hot value is spread over many partitions), sorted inside
each partition and checkpointed to the cluster's checkpoint folder. The
checkpoint fixes the sampled range bounds, so the per-partition counts and the
rows they offset come from the same materialised partitions. The offsets table
has one row per partition, so broadcasting it is bounded by the partition
count, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _checkpoint_dir_ready(df: DataFrame) -> None:
    """Global ranking checkpoints its input: the cluster must name a shared folder."""
    checkpoint_dir(df.sparkSession)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    total: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds the 0-based position of each row in the total order `order`.

    `order` must be a strict total order (end it with a unique key). With
    `total`, the row count is added under that name as well.
    """
    _checkpoint_dir_ready(df)
    order = list(order)
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_rowid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_rowid"), _LOCAL_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(every).alias("_total"),
    )
    local = F.col("_rowid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + local)
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop("_rowid", "_part", "_offset", "_total")


def tile_of(position: Column, total: Column, k: int) -> Column:
    """NTILE(k) from a 0-based position among `total` rows.

    The first (total mod k) tiles get one extra member, as SQL's NTILE does.
    """
    q = F.floor(total / F.lit(k)).cast("long")
    m = (total % F.lit(k)).cast("long")
    big = m * (q + 1)
    first = F.floor(position / (q + 1)).cast("long") + 1
    rest = m + F.floor((position - big) / F.when(q > 0, q)).cast("long") + 1
    return F.when(position < big, first).otherwise(rest).cast("int")


def with_ntile(
    df: DataFrame, k: int, order: Sequence[Column], name: str, num_partitions: int | None = None
) -> DataFrame:
    """Adds NTILE(k) over the whole frame in the given strict order."""
    ranked = with_position(df, order, "_pos", total="_cnt", num_partitions=num_partitions)
    return ranked.withColumn(name, tile_of(F.col("_pos"), F.col("_cnt"), k)).drop("_pos", "_cnt")


def with_prefix_sum(
    df: DataFrame, order: Sequence[Column], value: str, name: str, inclusive: bool = False
) -> DataFrame:
    """Adds the running sum of `value` over a strict total order.

    Each partition's subtotal is offset by the subtotals of the partitions
    before it; inside a partition a window over the partition id adds the rest.
    """
    _checkpoint_dir_ready(df)
    order = list(order)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_rowid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_rowid"), _LOCAL_BITS)
    )
    sums = tagged.groupBy("_part").agg(F.sum(value).alias("_s"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_base"))
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_part").orderBy("_rowid").rowsBetween(Window.unboundedPreceding, end)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0))
    )
    return out.drop("_rowid", "_part", "_base")
