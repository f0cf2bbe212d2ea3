"""Scans, versioned writes, layouts, exports, views, constrained loads and the report suite."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of
from tillroll import catalog as C
from tillroll import schema as S
from tillroll.plans import cleaning, ingest, publishing
from tillroll.sources import export, layouts
from tillroll.sources.tables import SchemaMismatch, scan_table, table_path


def test_scan_order_items_matches_stored_rows(spark, sf001):
    assert_same(C.scan_order_items(spark, sf001), duck(sf001), publishing.SCAN_ORDER_ITEMS_SQL)


def test_scan_rejects_a_wrong_type_naming_table_and_column(spark, workdir):
    # Made-up rows whose quantity is stored as a double instead of a bigint.
    spark.createDataFrame(
        [(1, 1, 1, 2.0, None)],
        "order_item_id long, order_id long, product_id long, quantity double, "
        "unit_price decimal(10,2)",
    ).write.parquet(f"{workdir}/shop_order_items.parquet")
    with pytest.raises(SchemaMismatch, match="shop_order_items: column quantity"):
        scan_table(spark, workdir, S.ORDER_ITEMS)


@pytest.mark.parametrize("price", [", unit_price double", ", unit_price decimal(8,2)", ""])
def test_scan_checks_every_file_when_asked(spark, workdir, price):
    good = "order_item_id long, order_id long, product_id long, quantity long, unit_price decimal(10,2)"
    path = f"{workdir}/shop_order_items.parquet"
    spark.createDataFrame([(1, 1, 1, 2, None)], good).write.parquet(path)
    assert scan_table(spark, workdir, S.ORDER_ITEMS, every_file=True).count() == 1
    # A second, made-up file with another price type, or without the price column.
    spark.createDataFrame(
        [(2, 1, 1, 2, None)[: 5 if price else 4]],
        f"order_item_id long, order_id long, product_id long, quantity long{price}",
    ).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="shop_order_items: column unit_price"):
        scan_table(spark, workdir, S.ORDER_ITEMS, every_file=True)


def test_replace_and_append_publish_whole_versions(spark, sf001, workdir):
    con = duck(sf001)
    assert_same(
        C.replace_customers(spark, sf001, f"{workdir}/r"), con, publishing.REPLACE_CUSTOMERS_SQL
    )
    assert_same(
        C.append_feed_lines(spark, sf001, f"{workdir}/a"), con, publishing.APPEND_FEED_LINES_SQL
    )
    wh = ingest.open_warehouse(spark, f"{workdir}/a")
    first, second = wh.version(1), wh.version(2)
    assert wh.read(S.ORDER_ITEMS, first).count() + scan_table(
        spark, sf001, S.ITEM_FEED
    ).count() == wh.read(S.ORDER_ITEMS, second).count()
    # The appended version keeps the original part untouched and adds one.
    assert second.tables[S.ORDER_ITEMS][0] == first.tables[S.ORDER_ITEMS][0]
    assert len(second.tables[S.ORDER_ITEMS]) == 2


def test_orders_by_month_prunes_partitions(spark, sf001, workdir):
    out = C.orders_by_month(spark, sf001, f"{workdir}/m")
    assert_same(out, duck(sf001), layouts.ORDERS_BY_MONTH_SQL)
    months = [d for d in os.listdir(f"{workdir}/m") if d.startswith("order_month=")]
    assert len(months) >= 40
    march = layouts.read_orders_by_month(
        spark, f"{workdir}/m", dt.date(2025, 3, 1), dt.date(2025, 3, 31)
    )
    assert {r.order_month for r in march.select("order_month").distinct().collect()} == {"2025-03"}
    plan = march._jdf.queryExecution().executedPlan().toString()
    pruning = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "order_month" in pruning and "2025-03" in pruning


def _rows_scanned(df) -> int:
    """Rows that the plan's scans returned, before any filter of Spark's."""
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_plain_date_and_month_filters_skip_other_months(spark, sf001, workdir):
    orders = C.orders_by_month(spark, sf001, f"{workdir}/m")
    by_month = orders.where(F.col("order_month") == "2025-03")
    assert "PartitionFilters: [isnotnull(order_month" in by_month._jdf.queryExecution().executedPlan().toString()
    # A plain date filter opens the other months' files but reads no rows from them.
    one_day = orders.where(F.col("order_date") == dt.date(2025, 3, 5))
    assert 0 < _rows_scanned(one_day) <= by_month.count()


def test_bucketed_lines_group_and_join_without_moving(spark, sf001, workdir):
    table = C.bucketed_order_items(spark, sf001, f"{workdir}/b", buckets=8)
    assert_same(table, duck(sf001), layouts.BUCKETED_ORDER_ITEMS_SQL)
    grouped = table.groupBy("order_id").agg(F.sum("quantity"))
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
    files = [f for f in os.listdir(f"{workdir}/b") if f.endswith(".parquet")]
    assert len(files) == 8


def test_export_replaces_earlier_and_reads_back(spark, sf001, workdir):
    path = f"{workdir}/export"
    first = C.export_monthly_revenue(spark, sf001, path)
    second = C.export_monthly_revenue(spark, sf001, path)
    assert first.columns == ["month", "revenue", "orders"]
    assert_same(second, duck(sf001), export.MONTHLY_REVENUE_EXPORT_SQL)
    assert_same(spark.read.option("header", True).csv(path), duck(sf001), export.MONTHLY_REVENUE_EXPORT_SQL)
    # Made-up rows with a delimiter, a quote, a line break and a NULL.
    tricky = spark.createDataFrame(
        [("a,b", 'say "hi"', "two\nlines", None)], "w string, x string, y string, z string"
    )
    export.export_report(tricky, f"{workdir}/tricky")
    back = export.read_export(spark, f"{workdir}/tricky").collect()[0]
    assert tuple(back) == ("a,b", 'say "hi"', "two\nlines", None)


def test_views_are_queryable_by_name(spark, sf001):
    assert rows_of(C.register_views(spark, sf001)) == rows_of(C.customer_ltv(spark, sf001))
    assert spark.sql("SELECT count(*) FROM product_performance").collect()[0][0] > 0


def test_load_refuses_dirty_tables_and_publishes_clean_ones(spark, sf001, workdir):
    violations = C.load_dataset(spark, sf001, f"{workdir}/dirty")
    assert_same(violations, duck(sf001), publishing.LOAD_DATASET_SQL)
    assert ingest.open_warehouse(spark, f"{workdir}/dirty").versions() == []


def test_cleaning_publishes_the_sound_rows_of_every_table(spark, odd_root, workdir):
    assert_same(C.publish_clean_dataset(spark, odd_root, f"{workdir}/wh"), duck(odd_root), cleaning.PUBLISH_CLEAN_DATASET_SQL)
    wh = ingest.open_warehouse(spark, f"{workdir}/wh")
    wh.schemas[cleaning.REJECTED_ROWS] = cleaning.REJECTED_SCHEMA
    clean = {t: wh.read(t) for t in S.RETAIL_TABLES}
    again = cleaning.publish_clean_dataset(wh, clean)
    assert all(r.rejected == r.copies == 0 and r.published > 0 for r in again.collect())
    rejected = wh.read(cleaning.REJECTED_ROWS, wh.version(1))
    assert {tuple(r) for r in rejected.where("table_name = 'shop_orders'").select("rule", "column_name").distinct().collect()} > {
        ("allowed_values", "status"), ("foreign_key", "customer_id")
    }
    # Sound tables load as they are.
    found, version = publishing.load_dataset(ingest.open_warehouse(spark, f"{workdir}/loaded"), clean)
    assert found.isEmpty() and version.number == 1 and set(version.tables) == set(S.RETAIL_TABLES)


def test_views_show_every_new_version(spark, sf0001, workdir):
    changes = C.refresh_views_after_feed(spark, sf0001, f"{workdir}/wh")
    assert_same(changes, duck(sf0001), ingest.VALUES_BEFORE_AND_AFTER_FEED_SQL)
    wh = ingest.open_warehouse(spark, f"{workdir}/wh")
    # The orders table itself holds the new totals; a later batch writes few of its parts anew.
    before = wh.version()
    assert rows_of(wh.loaded(S.ORDERS, before)) == rows_of(ingest.current_orders(wh))
    order, product = (scan_table(spark, sf0001, t).first()[0] for t in (S.ORDERS, S.PRODUCTS))
    at = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    line = (900, at, 10**12, order, product, 1, Decimal("2.00"))  # a made-up line
    publishing.follow_views(wh)
    ingest.apply_batch(wh, spark.createDataFrame([line], S.SCHEMAS[S.ITEM_FEED]), settle=True)
    after = wh.version()
    assert len(set(after.tables[S.ORDERS]) - set(before.tables[S.ORDERS])) == 1
    assert rows_of(wh.loaded(S.ORDERS, after)) == rows_of(ingest.current_orders(wh))
    # Loading the tables again clears totals and progress.
    wh.register({t: table_path(sf0001, t) for t in S.RETAIL_TABLES})
    values = changes.select("customer_id", "value_before")
    assert rows_of(spark.table("customer_ltv").select("customer_id", "lifetime_value")) == rows_of(values)


def test_report_suite_writes_fifteen_reports(spark, sf0001, workdir):
    suite = C.report_suite(spark, sf0001, f"{workdir}/s").collect()
    written = {r.report: r.row_count for r in suite}
    assert len(written) == 15
    assert written["kpi_overview"] == 1
    # Every written report reads back equal to the report computed directly.
    paths = {r.report: r.path for r in suite}
    for name in ("category_margin", "rfm_segment_summary", "customer_ltv", "revenue_yoy"):
        direct = getattr(C, name)(spark, sf0001)
        assert rows_of(spark.read.parquet(paths[name])) == rows_of(direct)


def test_compaction_keeps_rows_and_old_versions(spark, sf001, workdir):
    C.append_feed_lines(spark, sf001, f"{workdir}/a")
    wh = ingest.open_warehouse(spark, f"{workdir}/a")
    before = wh.version()
    after = wh.compact(S.ORDER_ITEMS, files=4)
    assert len(after.tables[S.ORDER_ITEMS]) == 1
    assert rows_of(wh.read(S.ORDER_ITEMS, after)) == rows_of(wh.read(S.ORDER_ITEMS, before))
    assert len(wh.version(before.number).tables[S.ORDER_ITEMS]) == 2


def test_scan_names_a_missing_column(spark, workdir):
    # Made-up order lines stored without their price column.
    spark.createDataFrame(
        [(1, 1, 1, 2)], "order_item_id long, order_id long, product_id long, quantity long"
    ).write.parquet(f"{workdir}/shop_order_items.parquet")
    with pytest.raises(SchemaMismatch, match="shop_order_items: column unit_price is missing"):
        scan_table(spark, workdir, S.ORDER_ITEMS)
