"""Loading, publishing and delivering: constrained loads, views and the report suite."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.operators import integrity, sales
from tillroll.operators.integrity import VIOLATION_SCHEMA
from tillroll.plans import cohorts, customers, kpis, products, trends
from tillroll.sources.store import Version, Warehouse
from tillroll.sources.tables import Dataset, load_dataset_tables


def load_dataset(
    wh: Warehouse, tables: dict[str, DataFrame], parts: dict[str, list[str]] | None = None
) -> tuple[DataFrame, Version | None]:
    """Validates the eight tables and publishes them together only when nothing is violated.

    The violations are written once (so they are computed once) and returned
    read back, with the published version or None. With `parts`, the tables
    were already written as those unpublished parts and are published as
    they are. Stock and totals are loaded as given: no maintenance runs.
    """
    spark = wh.spark
    report = f"{wh.root}/_reports/violations-{uuid.uuid4().hex}"
    integrity.integrity_violations(tables).write.mode("errorifexists").parquet(report)
    violations = spark.read.schema(VIOLATION_SCHEMA).parquet(report)
    if not violations.isEmpty():
        return violations, None
    if parts is None:
        parts = {t: [wh.write_part(t, tables[t], check_types=True)] for t in S.RETAIL_TABLES}
    return violations, wh.commit(replace=parts, restart=True)


def load_from_folder(wh: Warehouse, root: str) -> tuple[DataFrame, Version | None]:
    """Reads every table with its declared schema (all files checked), then loads it."""
    ds = load_dataset_tables(wh.spark, root, every_file=True, with_feed=False)
    return load_dataset(wh, ds.tables())


def register_views(ds: Dataset) -> None:
    """Publishes customer_ltv and product_performance as session views for SQL clients.

    A view is bound to the tables it was built on; `follow_views` keeps them current.
    """
    customers.customer_ltv(ds.customers, ds.orders).createOrReplaceTempView("customer_ltv")
    products.product_performance(
        ds.products, ds.categories, ds.order_items, ds.orders, ds.reviews
    ).createOrReplaceTempView("product_performance")


def follow_views(wh: Warehouse) -> None:
    """Registers the views, now and again after every commit through `wh`.

    SQL clients of the session then always read the latest published version by name.
    """
    def refresh(version: Version) -> None:
        register_views(dataset_of(wh, version))

    refresh(wh.version())
    wh.after_commit.append(refresh)


def dataset_of(wh: Warehouse, version: Version | None = None) -> Dataset:
    """The retail tables of a published version."""
    version = version or wh.version()
    frames = {t.removeprefix("shop_"): wh.read(t, version) for t in S.RETAIL_TABLES}
    return Dataset(**frames)


def all_reports(ds: Dataset) -> dict[str, DataFrame]:
    """The fifteen standard reports over one dataset.

    The RFM scores are computed once, and so are the per-product line totals
    (one pass over the line table for both the completed-only and the
    all-status views, checkpointed: one row per product).
    """
    o = ds.orders
    scores = customers.rfm_scores(o)
    both = sales.product_line_totals_both(ds.order_items, o).checkpoint()
    completed, every = sales.completed_view(both), sales.all_status_view(both)
    return {
        "kpi_overview": kpis.kpi_overview(o),
        "monthly_revenue": kpis.monthly_revenue(o),
        "category_margin": kpis.category_margin(
            ds.order_items, ds.products, ds.categories, o, totals=completed
        ),
        "store_leaderboard": kpis.store_leaderboard(o, ds.stores),
        "rfm_customers": customers.top_scored(scores),
        "rfm_segment_summary": customers.segment_summary(scores),
        "segment_revenue_share": customers.segment_share(scores),
        "cohort_activity": cohorts.cohort_activity(o),
        "cohort_retention": cohorts.cohort_retention(o),
        "revenue_running_total": trends.revenue_running_total(o),
        "revenue_moving_avg": trends.revenue_moving_avg(o),
        "top_products_per_category": products.top_products_per_category(
            ds.order_items, ds.products, ds.categories, o, totals=completed
        ),
        "revenue_yoy": trends.revenue_yoy(o),
        "customer_ltv": customers.customer_ltv(ds.customers, o),
        "product_performance": products.product_performance(
            ds.products, ds.categories, ds.order_items, o, ds.reviews, totals=every
        ),
    }


def report_suite(
    spark: SparkSession, ds: Dataset, out: str, concurrent_jobs: int = 4
) -> DataFrame:
    """Writes each report to its own Parquet folder under `out`.

    Returns (report, path, row_count), counted from what was written. Each
    report reads only the columns and rows it needs straight from Parquet;
    the order table is not cached, since at full scale it would not fit. The
    reports are independent, so up to `concurrent_jobs` of them are submitted
    at once and small reports share the cluster instead of queueing.
    """
    reports = all_reports(ds)
    rows = [(name, f"{out.rstrip('/')}/{name}") for name in reports]

    def write(item: tuple[str, str]) -> None:
        name, path = item
        reports[name].write.mode("errorifexists").parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        list(pool.map(write, rows))
    written = None
    for name, path in rows:
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "row_count"
        )
        written = counted if written is None else written.unionByName(counted)
    return written


# Reference SQL over tables registered under their stored names.
LOAD_DATASET_SQL = integrity.INTEGRITY_VIOLATIONS_SQL
REPLACE_CUSTOMERS_SQL = "SELECT * FROM shop_customers"
SCAN_ORDER_ITEMS_SQL = "SELECT * FROM shop_order_items"
APPEND_FEED_LINES_SQL = """
SELECT * FROM shop_order_items
UNION ALL
SELECT order_item_id, order_id, product_id, quantity, unit_price FROM shop_item_feed
"""
