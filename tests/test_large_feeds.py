"""A feed too large for broadcasts: joins sort none of the large tables and find the same rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll import schema as S
from tillroll.operators import joins
from tillroll.plans import demand, ingest


@pytest.fixture()
def tables(spark):
    """Made-up stored lines, orders and products, and a feed with repeated ids."""
    at = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
    frame = lambda table, rows: spark.createDataFrame(rows, S.SCHEMAS[table])
    price = Decimal("2.50")
    lines = frame(S.ORDER_ITEMS, [(i, i % 50, i % 7, 1, price) for i in range(200)])
    day = dt.date(2026, 6, 20)
    orders = frame(S.ORDERS, [(i, 1, 1, None, day, "completed", price) for i in range(50)])
    products = frame(S.PRODUCTS, [(i, f"p{i}", 1, price, price, 100) for i in range(7)])
    feed = frame(S.ITEM_FEED, [(i // 40, at + dt.timedelta(minutes=i), 150 + i % 90, i % 55, i % 8, i % 3, price) for i in range(160)])
    return feed, lines, orders, products


@pytest.fixture()
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_more_orders_are_dealt_over_more_tasks(tables, no_broadcasts, monkeypatch):
    monkeypatch.setattr(demand, "TASK_ORDERS", 2)
    _, lines, orders, products = tables
    sold = demand.period_units(products, lines, orders, demand.START, 1, 1)
    assert "hashpartitioning(order_id" in _plan(sold) and ", 25), REPARTITION_BY_NUM" in _plan(sold)
    assert {r.product_id: r.u1 for r in sold.collect()} == {p: len(range(p, 200, 7)) for p in range(7)}


def test_more_order_totals_are_read_by_more_tasks(spark, tables, no_broadcasts, monkeypatch, workdir):
    feed, lines, orders, products = tables
    wh = ingest.open_warehouse(spark, workdir)
    for table, rows in ((S.ORDER_ITEMS, lines), (S.ORDERS, orders), (S.PRODUCTS, products)):
        wh.replace_table(table, rows)
    ingest.ingest_feed(wh, feed)
    before = sorted(ingest.current_order_totals(wh).collect())
    monkeypatch.setattr(joins, "TASK_KEY_BYTES", ingest.TOTAL_BYTES)
    totals = ingest.current_order_totals(wh)
    tasks = wh.read(ingest.ORDER_TOTALS).count()
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in _plan(totals)
    assert sorted(totals.collect()) == before


def test_a_few_commits_make_no_lookup_tables(spark, tables, monkeypatch, workdir):
    feed, lines, orders, products = tables

    def applied(folder):
        wh = ingest.open_warehouse(spark, f"{workdir}/{folder}")
        for table, rows in ((S.ORDER_ITEMS, lines), (S.ORDERS, orders), (S.PRODUCTS, products)):
            wh.replace_table(table, rows)
        version = ingest.ingest_feed(wh, feed, batches_per_commit=1)
        found = (ingest.judged_rows(wh).drop("version"), ingest.current_order_totals(wh), wh.read(S.PRODUCTS))
        return version, [sorted(map(str, rows.collect())) for rows in found]

    few, found = applied("few")
    assert not few.tables.get(ingest.KNOWN_ORDERS) and not few.tables.get(ingest.KNOWN_LINES)
    monkeypatch.setattr(ingest, "WHOLE_READS", 2)
    many, same = applied("many")
    assert many.tables[ingest.KNOWN_ORDERS] and many.tables[ingest.KNOWN_LINES]
    assert found == same
