"""Applying delivered feed rows to a published warehouse.

A commit judges newly landed rows together with all that landed before and
publishes everything that follows from it at once: the rows' decisions, the
products with their new stock levels and the totals of the touched orders. A
run that stops before committing leaves nothing visible and the next run
redoes it; a run after a commit skips the rows that have a decision.

Rows may land in any order. Where a late row overturns a published decision,
the commit holds a correction, and lines, stock and totals follow it. The final
decisions are those of judging the whole feed at once.

What a commit writes grows with its own rows, not with the tables:

* ``feed_decisions`` is a log of decisions and corrections. The order lines are the
  loaded lines and the rows that the log accepts.
* ``order_total_updates`` is a log of new order totals; readers of the orders see the
  latest one of each order.
* The first commits find their keys in the whole tables. After WHOLE_READS of them, known
  orders with their line sums and known line ids are looked up in tables cut into
  buckets by key: only the buckets of the batch's keys are read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from tillroll import schema as S
from tillroll.functions.money import line_amount, money
from tillroll.operators import maintenance
from tillroll.operators.joins import dealt, hashed, semi_join_by_keys
from tillroll.sources.store import Version, Warehouse

FEED_DECISIONS = "feed_decisions"
ORDER_TOTALS = "order_total_updates"
KNOWN_ORDERS = "known_orders"
KNOWN_LINES = "known_lines"

# Keys in a bucket of a lookup table, and the fewest and most buckets.
BUCKET_KEYS = 2_000_000
BUCKETS = (16, 10_000)
# Commits that read whole tables before lookup tables are made: making them shuffles all
# lines and orders, which takes about as long as these commits save with them.
WHOLE_READS = 8

TOTAL = T.DecimalType(38, 2)
# About what a new order total takes in memory.
TOTAL_BYTES = 48
DECISIONS_SCHEMA = T.StructType(
    list(S.SCHEMAS[S.ITEM_FEED].fields)
    + [
        T.StructField("contends", T.BooleanType(), True),
        T.StructField("correction", T.BooleanType(), True),
        T.StructField("first_accepted", T.BooleanType(), True),
        T.StructField("accepted", T.BooleanType(), True),
        T.StructField("rule", T.StringType(), True),
        T.StructField("version", T.LongType(), True),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("total_amount", TOTAL, True),
        T.StructField("feed_lines", T.LongType(), True),
        T.StructField("version", T.LongType(), True),
    ]
)
KNOWN_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("line_sum", TOTAL, True),
        T.StructField("bucket", T.IntegerType(), True),
    ]
)
KNOWN_LINES_SCHEMA = T.StructType(
    [T.StructField("order_item_id", T.LongType(), True), T.StructField("bucket", T.IntegerType(), True)]
)
INGEST_SCHEMAS = {
    FEED_DECISIONS: DECISIONS_SCHEMA,
    ORDER_TOTALS: TOTALS_SCHEMA,
    KNOWN_ORDERS: KNOWN_ORDERS_SCHEMA,
    KNOWN_LINES: KNOWN_LINES_SCHEMA,
}

# Called in each commit with the warehouse, the version before it and the changed
# lines; returns parts to append to further tables.
Follower = Callable[[Warehouse, Version, DataFrame], dict[str, list[str]]]


class RetailWarehouse(Warehouse):
    """A warehouse whose order lines and order totals include the applied feed."""

    derived = {
        S.ORDERS: ((ORDER_TOTALS, KNOWN_ORDERS), ("settled", "whole_reads")),
        S.ORDER_ITEMS: (
            (FEED_DECISIONS, ORDER_TOTALS, KNOWN_ORDERS, KNOWN_LINES),
            ("last_epochs", "corrected", "settled", "whole_reads"),
        ),
    }

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        version = version or self.version()
        if table == S.ORDERS and version.tables.get(ORDER_TOTALS) and not version.meta.get("all_settled"):
            return current_orders(self, version)
        if table == S.ORDER_ITEMS and version.tables.get(FEED_DECISIONS):
            return self.loaded(table, version).unionByName(accepted_lines(self, version))
        return super().read(table, version)

    def loaded(self, table: str, version: Version) -> DataFrame:
        """A table as it was loaded, without what the feed added."""
        return super().read(table, version)

    def append_rows(self, table: str, df: DataFrame) -> Version:
        """Adds a batch as a new part; lookup tables that it makes stale are built anew when needed."""
        stale = {KNOWN_ORDERS: [], KNOWN_LINES: []} if table in (S.ORDERS, S.ORDER_ITEMS) else {}
        return self.commit(append={table: [self.write_part(table, df)]}, replace=stale)


def open_warehouse(spark, root: str) -> RetailWarehouse:
    return RetailWarehouse(spark, root, INGEST_SCHEMAS)


def _latest_totals(wh: Warehouse, version: Version) -> DataFrame:
    """The latest new total of every order the feed has touched."""
    latest = F.max_by(F.struct("total_amount", "feed_lines", "version"), "version").alias("_new")
    log = wh.read(ORDER_TOTALS, version)
    log = dealt(log, "order_id", log.count() * TOTAL_BYTES)
    return log.groupBy("order_id").agg(latest).select("order_id", "_new.*")


def _with_totals(wh: RetailWarehouse, version: Version, kind: T.DecimalType) -> DataFrame:
    """The orders; those with an accepted line have the sum of their lines as total."""
    new = _latest_totals(wh, version)
    if not version.meta.get("settled"):  # the stored totals are still those that were loaded
        new = new.where("feed_lines <> 0")
    return _replaced_totals(wh.loaded(S.ORDERS, version), new, kind)


def _replaced_totals(orders: DataFrame, totals: DataFrame, kind: T.DecimalType) -> DataFrame:
    orders = orders.withColumn("total_amount", F.col("total_amount").cast(kind))
    new = totals.select("order_id", F.col("total_amount").cast(kind).alias("_new_total"))
    total = F.coalesce("_new_total", "total_amount").alias("total_amount")
    return orders.join(hashed(new), "order_id", "left").select(
        *(total if c == "total_amount" else F.col(c) for c in S.columns(S.ORDERS))
    )


def current_orders(wh: RetailWarehouse, version: Version | None = None) -> DataFrame:
    """Orders with the latest total of each; repeats kept."""
    return _with_totals(wh, version or wh.version(), S.MONEY)


def current_order_totals(wh: RetailWarehouse, version: Version | None = None) -> DataFrame:
    """(order_id, total_amount) per order row, new totals at full precision."""
    return _with_totals(wh, version or wh.version(), TOTAL).select("order_id", "total_amount")


def _corrected(log: DataFrame) -> DataFrame:
    """The log's decisions with the latest correction of each applied."""
    # A correction names its row by id, batch and arrival: rows tied on all three are never accepted.
    key = ["order_item_id", "batch_id", "arrived_at"]
    fixes = log.where("correction").groupBy(*key).agg(F.max_by("accepted", "version").alias("_fixed"))
    accepted = F.coalesce("_fixed", "accepted")
    rule = F.when(F.col("_fixed").isNull(), F.col("rule")).when(~F.col("_fixed"), F.lit("primary_key"))
    return log.where("not correction").join(fixes, key, "left").select(
        *(accepted.alias(c) if c == "accepted" else rule.alias(c) if c == "rule" else c for c in log.columns)
    )


def judged_rows(wh: Warehouse, version: Version | None = None) -> DataFrame:
    """Every judged feed row with its current decision, and the one when its file had landed."""
    version = version or wh.version()
    log = wh.read(FEED_DECISIONS, version)
    return _corrected(log) if version.meta.get("corrected") else log


def accepted_lines(wh: Warehouse, version: Version | None = None) -> DataFrame:
    """The accepted feed rows as order lines."""
    return judged_rows(wh, version).where("accepted").select(*S.LINE_COLUMNS)


def decisions_of(wh: Warehouse) -> DataFrame:
    """(batch_id, order_item_id, accepted, rule) of every judged feed row."""
    return judged_rows(wh).select(*maintenance.DECISION_COLUMNS)


def pending_rows(wh: Warehouse, feed: DataFrame, version: Version) -> DataFrame:
    """Feed rows that no earlier run has judged.

    Rows are matched with the stored decisions by delivery batch and line id, so
    the rest of a batch that was delivered in parts is still applied. Where only
    some copies of a line were judged, the remaining number of copies is pending.
    """
    if not version.tables.get(FEED_DECISIONS):
        return feed
    key = ["batch_id", "order_item_id"]
    judged = wh.read(FEED_DECISIONS, version).where("not correction").groupBy(*key).agg(F.count("*").alias("_judged"))
    judged = judged.select(*(F.col(c).alias(f"_{c}") for c in key), "_judged")
    same = feed["batch_id"].eqNullSafe(judged["_batch_id"]) & feed["order_item_id"].eqNullSafe(judged["_order_item_id"])
    known = feed.join(judged, same, "left")
    partly = Window.partitionBy(*key).orderBy(*feed.columns)
    rest = known.where("_judged is not null").withColumn("_copy", F.row_number().over(partly)).where("_copy > _judged")
    return known.where("_judged is null").select(*feed.columns).unionByName(rest.select(*feed.columns))


# Lookup tables


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def with_lookups(wh: RetailWarehouse) -> Version:
    """The latest version, with lookup tables for the keys of later batches."""
    version = wh.version()
    if _has_lookups(version):
        return version
    lines = wh.loaded(S.ORDER_ITEMS, version).select("order_item_id").where("order_item_id is not null").distinct()
    sums = wh.read(S.ORDER_ITEMS, version).groupBy("order_id").agg(money(F.sum(line_amount())).alias("line_sum"))
    orders = wh.loaded(S.ORDERS, version).select("order_id").where("order_id is not null").distinct()
    few, many = BUCKETS
    buckets = min(max(few, wh.loaded(S.ORDER_ITEMS, version).count() // BUCKET_KEYS), many)
    parts = {}
    for table, rows, key in (
        (KNOWN_ORDERS, orders.join(sums, "order_id", "left"), "order_id"),
        (KNOWN_LINES, lines, "order_item_id"),
    ):
        dealt = rows.withColumn("bucket", _bucket(key, buckets)).repartition("bucket")
        parts[table] = [wh.write_part(table, dealt, partition_by="bucket")]
    meta = {"buckets": buckets, "summed": version.number, "whole_reads": 0}
    return wh.commit(replace=parts, meta=meta, base=version)


def _has_lookups(version: Version) -> bool:
    return bool(version.tables.get(KNOWN_ORDERS) and version.tables.get(KNOWN_LINES))


def looked_up(wh: Warehouse, version: Version, table: str, keys: DataFrame) -> DataFrame:
    """The rows of a lookup table in the buckets that `keys` fall in."""
    key = wh.schemas[table].fieldNames()[0]
    # At most one value per bucket.
    found = keys.select(_bucket(key, version.meta["buckets"])).distinct().collect()
    return wh.read(table, version).where(F.col("bucket").isin([r.bucket for r in found]))


# Applying rows


def _new_totals(wh: RetailWarehouse, base: Version, changes: DataFrame) -> DataFrame:
    """The totals of the orders whose lines change."""
    totals = changes.groupBy("order_id").agg(
        F.sum(line_amount() * F.col("sign")).alias("_amount"), F.sum("sign").alias("_lines")
    )
    if _has_lookups(base):
        # These sums hold all lines of the version that the lookup table was built from.
        summed = base.meta["summed"]
        loaded = looked_up(wh, base, KNOWN_ORDERS, changes).select("order_id", "line_sum")
    else:
        summed = base.number
        lines = wh.read(S.ORDER_ITEMS, base).select("order_id", "quantity", "unit_price")
        loaded = semi_join_by_keys(lines, changes, "order_id").groupBy("order_id").agg(
            money(F.sum(line_amount())).alias("line_sum")
        )
    totals = totals.join(hashed(loaded), "order_id", "left")
    before, feed_lines = F.col("line_sum"), F.lit(0)
    if base.tables.get(ORDER_TOTALS):
        touched = semi_join_by_keys(_latest_totals(wh, base), changes, "order_id")
        totals = totals.join(touched, "order_id", "left")
        newer = F.col("version") > summed
        before = F.when(newer, F.col("total_amount")).otherwise(F.col("line_sum"))
        feed_lines = F.coalesce("feed_lines", F.lit(0))
    return totals.select(
        "order_id",
        money(F.coalesce(before, F.lit(0).cast(TOTAL)) + F.col("_amount")).alias("total_amount"),
        (feed_lines + F.col("_lines")).alias("feed_lines"),
        F.lit(base.number + 1).alias("version"),
    )


def _settled_orders(wh: RetailWarehouse, base: Version, totals: DataFrame) -> tuple[list[str], int]:
    """Parts of the orders table with `totals` written into it, and the number of buckets.

    The table is cut into buckets of order ids once; after that only the buckets of
    the touched orders are written anew.
    """
    old = base.tables[S.ORDERS]
    cut = {int(m[1]): p for p in old if (m := re.search(r"/bucket=(\d+)$", p))}
    if len(cut) == len(old):
        buckets = base.meta["order_buckets"]
        touched = [r.bucket for r in totals.select(_bucket("order_id", buckets)).distinct().collect()]
        rows = wh.read_parts(S.ORDERS, [cut.pop(b) for b in touched if b in cut])
    else:
        rows, cut = wh.read(S.ORDERS, base), {}
        few, many = BUCKETS
        buckets = min(max(few, rows.count() // BUCKET_KEYS), many)
    path = f"{wh.root}/{S.ORDERS}/settled-{uuid.uuid4().hex}"
    new = _replaced_totals(rows, totals, S.MONEY).withColumn("bucket", _bucket("order_id", buckets))
    new.repartition("bucket").write.partitionBy("bucket").parquet(path)
    written = wh.spark.read.parquet(path).select("bucket").distinct().collect()
    return [*cut.values(), *(f"{path}/bucket={r.bucket}" for r in written)], buckets


def apply_batch(
    wh: RetailWarehouse,
    rows: DataFrame,
    meta: dict | None = None,
    followers: tuple[Follower, ...] = (),
    settle: bool = False,
) -> Version:
    """Judges `rows` and publishes all effects in one commit.

    `rows` has the feed columns and may have `landing`, text that sorts the files of
    the rows by landing; without it they have all landed together. With `settle` the
    new totals are written into the orders table itself. An order whose accepted
    lines are taken back after that keeps the sum of its remaining lines.
    """
    base = wh.version()
    earlier = None
    lines, orders = wh.loaded(S.ORDER_ITEMS, base), wh.loaded(S.ORDERS, base)
    if base.tables.get(FEED_DECISIONS):
        if _has_lookups(base) or base.meta.get("whole_reads", 0) >= WHOLE_READS:
            base = with_lookups(wh)
            lines, orders = (looked_up(wh, base, t, rows) for t in (KNOWN_LINES, KNOWN_ORDERS))
        log = wh.read(FEED_DECISIONS, base).where("contends")
        earlier = _corrected(semi_join_by_keys(log, rows, "order_item_id"))
    products = wh.read(S.PRODUCTS, base)
    if "landing" not in rows.columns:
        rows = rows.withColumn("landing", F.lit(""))

    # Decisions are written once and every effect is derived from that stored
    # part, so the steps below cannot see different judgements.
    # Judging passes over the checked rows several times; the large tables are searched once.
    checked = maintenance.with_fault(rows, lines, orders, products).persist(StorageLevel.DISK_ONLY)
    judged = maintenance.judge_landed(checked, earlier)
    part = wh.write_part(FEED_DECISIONS, judged.withColumn("version", F.lit(base.number + 1)))
    checked.unpersist()
    stored = wh.read_parts(FEED_DECISIONS, [part])
    sign = F.when(F.col("accepted"), 1).otherwise(-1).alias("sign")
    changes = stored.where("accepted or correction").select("arrived_at", *S.LINE_COLUMNS, sign)

    taken = changes.withColumn("quantity", F.col("quantity") * F.col("sign"))
    stock = wh.write_part(S.PRODUCTS, maintenance.decrement_stock_table(products, taken))
    totals = wh.write_part(ORDER_TOTALS, _new_totals(wh, base, changes))
    replace, append = {S.PRODUCTS: [stock]}, {FEED_DECISIONS: [part], ORDER_TOTALS: [totals]}
    meta = dict(meta or {})
    if settle:
        replace[S.ORDERS], meta["order_buckets"] = _settled_orders(wh, base, wh.read_parts(ORDER_TOTALS, [totals]))
    for follower in followers:
        append |= follower(wh, base, changes)
    corrected = base.meta.get("corrected") or (earlier is not None and not stored.where("correction").isEmpty())
    if not _has_lookups(base):
        meta["whole_reads"] = base.meta.get("whole_reads", 0) + 1
    meta |= {"corrected": bool(corrected), "settled": settle or bool(base.meta.get("settled")), "all_settled": settle}
    version = wh.commit(replace=replace, append=append, meta=meta, base=base)
    for table in append:
        version = wh.merge_small_parts(table)
    return version


def ingest_feed(
    wh: RetailWarehouse, feed: DataFrame, batches_per_commit: int | None = None, settle: bool = False
) -> Version:
    """Applies every pending delivery batch, optionally a few batches per commit.

    The result does not depend on how the batches are grouped into commits. `settle`
    is that of `apply_batch`.
    """
    version = wh.version()
    pending = pending_rows(wh, feed, version)
    if not batches_per_commit:
        return apply_batch(wh, pending, settle=settle)
    batch_ids = [
        r[0]
        for r in pending.select("batch_id").where(F.col("batch_id").isNotNull()).distinct()
        .orderBy("batch_id").collect()
    ]
    if not batch_ids:
        return apply_batch(wh, pending, settle=settle)
    for start in range(0, len(batch_ids), batches_per_commit):
        chunk = batch_ids[start : start + batches_per_commit]
        rows = pending.where(F.col("batch_id").between(chunk[0], chunk[-1]))
        if start == 0:
            rows = rows.unionByName(pending.where(F.col("batch_id").isNull()))
        apply_batch(wh, rows, settle=settle)
    return wh.version()


def register_base(wh: Warehouse, root: str) -> Version:
    """Publishes the stored retail tables under `root` as the first version, without copying."""
    from tillroll.sources.tables import scan_table, table_path

    for table in (S.ORDER_ITEMS, S.ORDERS, S.PRODUCTS):
        scan_table(wh.spark, root, table)  # fails on a schema mismatch
    return wh.register({t: table_path(root, t) for t in (S.ORDER_ITEMS, S.ORDERS, S.PRODUCTS)})


# Reference SQL over tables registered under their stored names.
VALUES_BEFORE_AND_AFTER_FEED_SQL = f"""
WITH t AS (SELECT DISTINCT order_id, total_amount AS new_total FROM ({maintenance.RECALC_ORDER_TOTALS_SQL}))
SELECT c.customer_id, CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(38,2)) AS value_before,
       CAST(coalesce(sum(t.new_total), 0) AS DECIMAL(38,2)) AS value_after
FROM shop_customers c
LEFT JOIN (shop_orders o JOIN t ON t.order_id = o.order_id AND o.status = 'completed') ON o.customer_id = c.customer_id
GROUP BY 1
"""
