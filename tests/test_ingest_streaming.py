"""Batch and streaming ingest: equal to the set-based judgement, restart-safe, batch-split invariant."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import  rows_of
from tillroll import catalog as C
from tillroll import schema as S
from tillroll.plans import ingest
from tillroll.sources.tables import scan_table, table_path


def test_commits_per_batch_group_give_the_same_state(spark, sf0001, workdir):
    whole = ingest.open_warehouse(spark, f"{workdir}/whole")
    ingest.register_base(whole, sf0001)
    the_feed = scan_table(spark, sf0001, S.ITEM_FEED)
    ingest.ingest_feed(whole, the_feed)

    split = ingest.open_warehouse(spark, f"{workdir}/split")
    ingest.register_base(split, sf0001)
    # Stop after the first 100 batches, then resume: the resumed run skips them.
    first_batches = the_feed.where((F.col("batch_id") < 100) | F.col("batch_id").isNull())
    ingest.ingest_feed(split, first_batches)
    ingest.ingest_feed(split, the_feed, batches_per_commit=250)
    ingest.ingest_feed(split, the_feed)  # nothing pending: changes nothing

    assert rows_of(ingest.decisions_of(split)) == rows_of(ingest.decisions_of(whole))
    assert rows_of(split.read(S.PRODUCTS)) == rows_of(whole.read(S.PRODUCTS))
    assert rows_of(ingest.current_order_totals(split)) == rows_of(ingest.current_order_totals(whole))
    assert rows_of(split.read(S.ORDER_ITEMS)) == rows_of(whole.read(S.ORDER_ITEMS))


def _land_in_order(spark, root, landing, groups=4):
    """Writes the feed as one file per group of delivery batches, oldest first."""
    the_feed = scan_table(spark, root, S.ITEM_FEED)
    bounds = [0, 150, 300, 500, 10**9][: groups + 1]
    for lo, hi in zip(bounds, bounds[1:]):
        part = the_feed.where((F.col("batch_id") >= lo) & (F.col("batch_id") < hi))
        if lo == 0:
            part = part.unionByName(the_feed.where(F.col("batch_id").isNull()))
        part.coalesce(1).write.mode("append").parquet(landing)


def _made_up_feed(spark, root):
    """A builder of feed rows with a fresh id for an existing order and product."""
    order_id = scan_table(spark, root, S.ORDERS).first()["order_id"]
    product_id = scan_table(spark, root, S.PRODUCTS).first()["product_id"]
    at = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)

    def rows(*batches, item=10**12):
        # Made-up feed lines, one per given delivery batch.
        return spark.createDataFrame(
            [(b, at, item, order_id, product_id, 1, Decimal("2.00")) for b in batches],
            S.SCHEMAS[S.ITEM_FEED],
        )

    return rows


def test_orders_carry_new_totals_until_they_are_replaced(spark, sf0001, workdir):
    wh = ingest.open_warehouse(spark, f"{workdir}/wh")
    wh.register({t: table_path(sf0001, t) for t in S.RETAIL_TABLES})
    loaded = rows_of(wh.read(S.ORDERS))
    C.register_views(spark, sf0001, wh.root)
    before = rows_of(spark.table("customer_ltv"))
    ingest.ingest_feed(wh, scan_table(spark, sf0001, S.ITEM_FEED))
    assert rows_of(wh.read(S.ORDERS)) == rows_of(ingest.current_orders(wh)) != loaded
    assert rows_of(C.register_views(spark, sf0001, wh.root)) != before
    lines = wh.read(S.ORDER_ITEMS).count()
    wh.register({t: table_path(sf0001, t) for t in S.RETAIL_TABLES})
    assert rows_of(wh.read(S.ORDERS)) == loaded
    ingest.ingest_feed(wh, scan_table(spark, sf0001, S.ITEM_FEED))
    assert wh.read(S.ORDER_ITEMS).count() == lines


START = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)


def _random_feed(rng, batches):
    """Made-up feed rows by batch: ids delivered again, ties, unknown keys, faulty values."""
    out = {}
    for batch in range(batches):
        out[batch] = [
            (
                batch, START + dt.timedelta(minutes=rng.choice((0, 20, 70, 130))), rng.choice((3, *range(100, 108))),
                rng.choice((1, 2, 3, 4, 5, 6, 6, 77)), rng.choice((1, 2, 3, 3, 88)), rng.choice((1, 2, 3, 0)),
                rng.choice((Decimal("0.99"), Decimal("10.00"), None)),
            )
            for _ in range(rng.randint(1, 6))
        ]
    return out


def _winners(rows):
    """The accepted rows of a feed, judged one id at a time."""
    valid = defaultdict(Counter)
    for r in rows:
        if None not in r and r[2] > 9 and r[3] < 7 and r[4] < 4 and r[5] > 0:
            valid[r[2]][r[:2]] += 1
    first = {i: min((k for k, n in seen.items() if n == 1), default=None) for i, seen in valid.items()}
    return [r for r in rows if None not in r and r[3] < 7 and r[4] < 4 and r[5] > 0 and first.get(r[2]) == r[:2]]


def test_a_later_batch_reads_only_the_buckets_of_its_keys(spark, sf0001, workdir):
    wh = ingest.open_warehouse(spark, f"{workdir}/wh")
    ingest.register_base(wh, sf0001)
    version = ingest.with_lookups(wh)
    rows = _made_up_feed(spark, sf0001)(1)
    for table in (ingest.KNOWN_ORDERS, ingest.KNOWN_LINES):
        found = ingest.looked_up(wh, version, table, rows)
        scan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(bucket" in scan
        whole = wh.read(table, version)
        assert 0 < found.count() < whole.count() / 8
        assert whole.select("bucket").distinct().count() == 16
