"""Every report and job as a function of (spark, root).

`root` is a folder holding the stored tables (``shop_orders.parquet`` and so
on). Each function reads the tables it needs with their declared schemas and
returns a DataFrame; further arguments change a report's date, window or
limit, or the place a job writes to. Jobs that write something return what they wrote, read
back. Jobs that write use a fresh folder under the cluster's checkpoint
folder unless a location is passed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.random import uniform_int
from tillroll.operators import integrity, maintenance, sampling
from tillroll.plans import (
    accounts,
    baskets,
    cleaning,
    cohorts,
    customers,
    demand,
    generate,
    ingest,
    kpis,
    products,
    publishing,
    repurchase,
    trends,
)
from tillroll.session import checkpoint_dir, scratch_path
from tillroll.sources import export, layouts
from tillroll.sources.tables import load_dataset_tables, scan_table, table_path
from tillroll.streaming import feed, hourly_sales


def _t(spark: SparkSession, root: str, table: str) -> DataFrame:
    return scan_table(spark, root, table)


def _orders(spark, root):
    return _t(spark, root, S.ORDERS)


# Headline KPIs


def kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    """Count, revenue and mean value of completed orders."""
    return kpis.kpi_overview(_orders(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue and order count per calendar month."""
    return kpis.monthly_revenue(_orders(spark, root))


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue, gross profit and margin percent per category name."""
    return kpis.category_margin(
        _t(spark, root, S.ORDER_ITEMS),
        _t(spark, root, S.PRODUCTS),
        _t(spark, root, S.CATEGORIES),
        _orders(spark, root),
    )


def store_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, revenue and mean order value per store with sales."""
    return kpis.store_leaderboard(_orders(spark, root), _t(spark, root, S.STORES))


def store_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, revenue and mean order value per store and month."""
    return kpis.store_month_revenue(_orders(spark, root), _t(spark, root, S.STORES))


# Customers and RFM


def customer_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer: last completed order date, completed orders, summed totals."""
    return customers.customer_order_stats(_orders(spark, root))


def rfm_scores(
    spark: SparkSession, root: str, as_of: dt.date = customers.AS_OF, recent_is_high: bool = False
) -> DataFrame:
    """RFM quintile scores, total and segment for every buyer."""
    return customers.rfm_scores(_orders(spark, root), as_of, recent_is_high)


def rfm_customers(
    spark: SparkSession,
    root: str,
    as_of: dt.date = customers.AS_OF,
    limit: int = 50,
    recent_is_high: bool = False,
) -> DataFrame:
    """The buyers with the highest RFM total, 50 unless `limit` is given."""
    return customers.rfm_customers(_orders(spark, root), as_of, limit, recent_is_high)


def rfm_customers_recent_high(spark: SparkSession, root: str) -> DataFrame:
    """The 50 top RFM buyers, with recent buyers scoring high on recency."""
    return customers.rfm_customers(_orders(spark, root), recent_is_high=True)


def rfm_segment_summary(
    spark: SparkSession, root: str, as_of: dt.date = customers.AS_OF, recent_is_high: bool = False
) -> DataFrame:
    """Buyers and revenue per RFM segment."""
    return customers.rfm_segment_summary(_orders(spark, root), as_of, recent_is_high)


def rfm_segment_summary_recent_high(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and revenue per RFM segment, recent buyers scoring high."""
    return customers.rfm_segment_summary(_orders(spark, root), recent_is_high=True)


def segment_revenue_share(
    spark: SparkSession, root: str, as_of: dt.date = customers.AS_OF, recent_is_high: bool = False
) -> DataFrame:
    """Buyers, revenue and percent share of revenue per RFM segment."""
    return customers.segment_revenue_share(_orders(spark, root), as_of, recent_is_high)


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with completed orders, lifetime value, first and last order."""
    return customers.customer_ltv(_t(spark, root, S.CUSTOMERS), _orders(spark, root))


def unify_customers(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Writes which account every customer belongs to; returns orders and lifetime value per account."""
    path = location or scratch_path(spark, "customer-accounts")
    accounts.account_map(_t(spark, root, S.CUSTOMERS)).write.parquet(path)
    return accounts.account_values(spark.read.parquet(path), _orders(spark, root))


def repurchase_scores(spark: SparkSession, root: str, cut: dt.date = repurchase.CUT) -> DataFrame:
    """Every buyer's chance of another completed order within 90 days after `cut`."""
    checkpoint_dir(spark)
    return repurchase.repurchase_scores(_orders(spark, root), cut)


def repurchase_quality(spark: SparkSession, root: str, cut: dt.date = repurchase.CUT) -> DataFrame:
    """How well the repurchase scores ranked buyers, and their mean beside the real share."""
    checkpoint_dir(spark)
    return repurchase.repurchase_quality(_orders(spark, root), cut)


def customer_country_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, completed orders and revenue per normalised customer country."""
    return customers.customer_country_revenue(_t(spark, root, S.CUSTOMERS), _orders(spark, root))


# Cohorts


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's first completed order date and cohort month."""
    return cohorts.customer_cohorts(_orders(spark, root))


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active buyers per cohort month and months since."""
    return cohorts.cohort_activity(_orders(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cohort activity with cohort size and retained percent."""
    return cohorts.cohort_retention(_orders(spark, root))


# Trends


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per day with sales."""
    return trends.daily_revenue(_orders(spark, root))


def revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily completed revenue and its running total."""
    return trends.revenue_running_total(_orders(spark, root))


def revenue_moving_avg(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Daily revenue with the mean of the last `n` sales days."""
    return trends.revenue_moving_avg(_orders(spark, root), n)


def revenue_moving_avg_calendar(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Daily revenue with the mean over the trailing `n` calendar days."""
    return trends.revenue_moving_avg_calendar(_orders(spark, root), n)


def revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue against the same month of the latest earlier year with sales."""
    return trends.revenue_yoy(_orders(spark, root))


def revenue_yoy_adjacent(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue against the same month exactly one year earlier."""
    return trends.revenue_yoy_adjacent(_orders(spark, root))


# Products


def _product_inputs(spark, root):
    return (
        _t(spark, root, S.ORDER_ITEMS),
        _t(spark, root, S.PRODUCTS),
        _t(spark, root, S.CATEGORIES),
        _orders(spark, root),
    )


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and line revenue of completed orders per sold product."""
    return products.product_sales(*_product_inputs(spark, root))


def top_products_per_category(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The `n` best sellers by revenue per category name, ties kept."""
    return products.top_products_per_category(*_product_inputs(spark, root), n=n)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share a completed order, with their lift over chance."""
    checkpoint_dir(spark)
    return baskets.products_bought_together(_t(spark, root, S.ORDER_ITEMS), _orders(spark, root))


def _demand_inputs(spark, root):
    checkpoint_dir(spark)
    return _t(spark, root, S.PRODUCTS), _t(spark, root, S.ORDER_ITEMS), _orders(spark, root)


def demand_forecast(spark: SparkSession, root: str, start: dt.date = demand.START) -> DataFrame:
    """Expected units of every product in the 28 days from `start`."""
    return demand.demand_forecast(*_demand_inputs(spark, root), start)


def demand_forecast_errors(spark: SparkSession, root: str, start: dt.date = demand.START) -> DataFrame:
    """Units missed by the last three forecasts, beside repeating the 28 days before."""
    return demand.forecast_errors(*_demand_inputs(spark, root), start)


def product_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and review count for every product."""
    return products.product_review_stats(_t(spark, root, S.PRODUCTS), _t(spark, root, S.REVIEWS))


def _performance(spark, root, completed_only):
    return products.product_performance(
        _t(spark, root, S.PRODUCTS),
        _t(spark, root, S.CATEGORIES),
        _t(spark, root, S.ORDER_ITEMS),
        _orders(spark, root),
        _t(spark, root, S.REVIEWS),
        completed_only=completed_only,
    )


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Every categorised product with stock, sales over all statuses and ratings."""
    return _performance(spark, root, completed_only=False)


def product_performance_completed(spark: SparkSession, root: str) -> DataFrame:
    """Every categorised product with stock, completed sales and ratings."""
    return _performance(spark, root, completed_only=True)


def reconcile_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    return products.reconcile_order_totals(_orders(spark, root), _t(spark, root, S.ORDER_ITEMS))


# Integrity rules


def _retail_tables(spark, root, every_file: bool = False) -> dict[str, DataFrame]:
    return {t: scan_table(spark, root, t, every_file) for t in S.RETAIL_TABLES}


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL primary keys in the eight retail tables."""
    return integrity.primary_key_violations(_retail_tables(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in mandatory columns of the eight retail tables."""
    return integrity.not_null_violations(_retail_tables(spark, root))


def check_unique_email(spark: SparkSession, root: str) -> DataFrame:
    """Customers sharing an email, compared case-sensitively."""
    return integrity.unique_email_violations({S.CUSTOMERS: _t(spark, root, S.CUSTOMERS)})


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References that match no parent key."""
    return integrity.foreign_key_violations(_retail_tables(spark, root))


def check_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status is not completed, cancelled or returned."""
    return integrity.order_status_violations({S.ORDERS: _orders(spark, root)})


def check_positive_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with a quantity of zero or less."""
    return integrity.positive_quantity_violations({S.ORDER_ITEMS: _t(spark, root, S.ORDER_ITEMS)})


def check_rating_range(spark: SparkSession, root: str) -> DataFrame:
    """Reviews rated outside 1 to 5."""
    return integrity.rating_range_violations({S.REVIEWS: _t(spark, root, S.REVIEWS)})


def integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every constraint violation of the eight retail tables."""
    return integrity.integrity_violations(_retail_tables(spark, root))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Products in declared column order, an omitted stock_qty set to 0."""
    return integrity.apply_defaults(_t(spark, root, S.PRODUCTS), S.PRODUCTS)


# Maintenance from the feed of new order lines


def _feed_inputs(spark, root):
    return (
        _t(spark, root, S.ITEM_FEED),
        _t(spark, root, S.ORDER_ITEMS),
        _orders(spark, root),
        _t(spark, root, S.PRODUCTS),
    )


def feed_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Accepted or rejected, with the failing rule, for every feed row."""
    return maintenance.feed_decisions(*_feed_inputs(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed rows per delivery batch and rule."""
    return maintenance.quarantine_summary(maintenance.classify_feed(*_feed_inputs(spark, root)))


def decrement_stock(spark: SparkSession, root: str) -> DataFrame:
    """Product stock after subtracting the accepted feed lines."""
    feed, items, orders, prods = _feed_inputs(spark, root)
    new_lines = maintenance.accepted_lines(feed, items, orders, prods)
    return maintenance.decrement_stock(prods, new_lines)


def recalc_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order totals after adding the accepted feed lines."""
    feed, items, orders, prods = _feed_inputs(spark, root)
    checkpoint_dir(spark)
    # The totals read the accepted lines several times; the feed is judged once.
    new_lines = maintenance.accepted_lines(feed, items, orders, prods).checkpoint()
    return maintenance.recalc_order_totals(orders, items, new_lines)


# Batch and streaming ingest of the feed into a published warehouse


def _ingest_warehouse(spark, root, location):
    wh = ingest.open_warehouse(spark, location or scratch_path(spark, "warehouse"))
    ingest.register_base(wh, root)
    return wh


def ingest_order_items(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Runs the batch ingest over the whole feed; returns every row's decision as published."""
    wh = _ingest_warehouse(spark, root, location)
    ingest.ingest_feed(wh, _t(spark, root, S.ITEM_FEED))
    return ingest.decisions_of(wh)


def _streamed(spark, root, location):
    base = location or scratch_path(spark, "stream")
    wh = _ingest_warehouse(spark, root, f"{base}/warehouse")
    _t(spark, root, S.ITEM_FEED)  # fails on a schema mismatch before streaming
    feed.run_to_end(spark, table_path(root, S.ITEM_FEED), wh, f"{base}/checkpoint")
    return wh


def stream_ingest_order_items(
    spark: SparkSession, root: str, location: str | None = None
) -> DataFrame:
    """Streams the feed into a warehouse; returns the accepted lines."""
    return feed.accepted_lines(_streamed(spark, root, location))


def stream_stock_levels(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Streams the feed into a warehouse; returns the absolute stock levels."""
    return feed.stock_levels(_streamed(spark, root, location))


def stream_order_totals(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Streams the feed into a warehouse; returns the order totals."""
    return feed.order_totals(_streamed(spark, root, location))


def stream_hourly_sales(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Streams the feed into a warehouse; returns the accepted sales per hour and store."""
    base = location or scratch_path(spark, "hourly")
    wh = hourly_sales.open_live_warehouse(spark, f"{base}/warehouse")
    ingest.register_base(wh, root)
    source = table_path(root, S.ITEM_FEED)
    feed.run_to_end(spark, source, wh, f"{base}/checkpoint", followers=(hourly_sales.keep_hourly_sales,))
    return hourly_sales.hourly_sales(wh)


# Scans, sinks, layouts and publishing


def scan_order_items(spark: SparkSession, root: str) -> DataFrame:
    """shop_order_items with its declared schema, every file's footer checked."""
    return scan_table(spark, root, S.ORDER_ITEMS, every_file=True)


def replace_customers(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publishes the stored customers as a replacement version and reads it back."""
    wh = ingest.open_warehouse(spark, location or scratch_path(spark, "replace"))
    wh.register({S.CUSTOMERS: table_path(root, S.CUSTOMERS)})
    wh.replace_table(S.CUSTOMERS, _t(spark, root, S.CUSTOMERS))
    return wh.read(S.CUSTOMERS)


def append_feed_lines(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Appends the feed's line columns to the order lines, unvalidated, and reads them back."""
    wh = ingest.open_warehouse(spark, location or scratch_path(spark, "append"))
    wh.register({S.ORDER_ITEMS: table_path(root, S.ORDER_ITEMS)})
    wh.append_rows(S.ORDER_ITEMS, _t(spark, root, S.ITEM_FEED).select(*S.LINE_COLUMNS))
    return wh.read(S.ORDER_ITEMS)


def orders_by_month(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Orders written partitioned by order month, read back."""
    path = location or scratch_path(spark, "orders-by-month")
    layouts.write_orders_by_month(_orders(spark, root), path)
    return layouts.read_orders_by_month(spark, path)


def bucketed_order_items(
    spark: SparkSession, root: str, location: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Order lines saved as a table bucketed and sorted by order_id, read back."""
    path = location or scratch_path(spark, "order-items-bucketed")
    return layouts.write_key_bucketed(
        _t(spark, root, S.ORDER_ITEMS), "shop_order_items_bucketed", path, buckets
    )


def register_views(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Registers customer_ltv and product_performance on published tables, then reads customer_ltv by name.

    `location` is a warehouse that already has the tables; without it the stored
    ones are published in a new one, uncopied.
    """
    wh = ingest.open_warehouse(spark, location or scratch_path(spark, "views"))
    if not wh.versions():
        wh.register({t: table_path(root, t) for t in S.RETAIL_TABLES})
    publishing.register_views(publishing.dataset_of(wh))
    return spark.sql("SELECT * FROM customer_ltv")


def refresh_views_after_feed(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Applies the whole feed to published tables; returns lifetime values before and after, read from the view."""
    wh = ingest.open_warehouse(spark, location or scratch_path(spark, "refreshed"))
    wh.register({t: table_path(root, t) for t in S.RETAIL_TABLES})
    publishing.follow_views(wh)
    before = spark.table("customer_ltv").select("customer_id", F.col("lifetime_value").alias("value_before"))
    ingest.ingest_feed(wh, _t(spark, root, S.ITEM_FEED), settle=True)
    after = spark.table("customer_ltv").select("customer_id", F.col("lifetime_value").alias("value_after"))
    return before.join(after, "customer_id")


def export_monthly_revenue(spark: SparkSession, root: str, location: str | None = None):
    """Monthly revenue exported as CSV with a header, read back as text."""
    path = location or scratch_path(spark, "export")
    export.export_report(kpis.monthly_revenue(_orders(spark, root)), path)
    return export.read_export(spark, path)


def load_dataset(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Validates the stored tables and publishes them only when clean; returns the violations."""
    wh = ingest.open_warehouse(spark, location or scratch_path(spark, "load"))
    violations, _ = publishing.load_from_folder(wh, root)
    return violations


def publish_clean_dataset(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Publishes the sound rows of the eight tables and sets the others aside; returns the counts."""
    wh = ingest.open_warehouse(spark, location or scratch_path(spark, "clean"))
    return cleaning.publish_clean_dataset(wh, _retail_tables(spark, root))


def report_suite(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Writes the fifteen standard reports, each to its own folder."""
    out = location or scratch_path(spark, "reports")
    return publishing.report_suite(spark, load_dataset_tables(spark, root, with_feed=False), out)


# Dataset generation and sampling. Sizes follow the given tables, so the work
# grows with them: about 625 customers per store, 6 orders per customer and
# 0.6 reviews per order, as in the stored data.

CUSTOMERS_PER_STORE = 625
ORDERS_PER_CUSTOMER = 6
REVIEWS_PER_ORDER = 0.6


def generate_products(spark: SparkSession, root: str) -> DataFrame:
    """Five generated products per stored category."""
    return generate.generate_products(_t(spark, root, S.CATEGORIES))


def generate_employees(spark: SparkSession, root: str) -> DataFrame:
    """Three to six generated employees per stored store."""
    return generate.generate_employees(_t(spark, root, S.STORES))


def generate_customers(spark: SparkSession, root: str) -> DataFrame:
    """As many generated customers as are stored, with unique emails and signup dates."""
    return generate.generate_customers(spark, _t(spark, root, S.CUSTOMERS).count())


def generate_orders(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Writes generated orders (six per stored customer) and their lines; returns the orders."""
    customers_df = _t(spark, root, S.CUSTOMERS)
    n = customers_df.count() * ORDERS_PER_CUSTOMER
    orders, lines = generate.generate_orders(
        customers_df,
        _t(spark, root, S.STORES),
        _t(spark, root, S.EMPLOYEES),
        _t(spark, root, S.PRODUCTS),
        n,
    )
    wh = ingest.open_warehouse(spark, location or scratch_path(spark, "generated-orders"))
    parts = {S.ORDERS: [wh.write_part(S.ORDERS, orders)], S.ORDER_ITEMS: [wh.write_part(S.ORDER_ITEMS, lines)]}
    return wh.read(S.ORDERS, wh.commit(replace=parts, restart=True))


def generate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Generated reviews, 0.6 per generated order."""
    customers_df = _t(spark, root, S.CUSTOMERS)
    n = int(customers_df.count() * ORDERS_PER_CUSTOMER * REVIEWS_PER_ORDER)
    return generate.generate_reviews(customers_df, _t(spark, root, S.PRODUCTS), n)


def generate_dataset(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Generates, validates and publishes a whole dataset sized from the stores."""
    stores = _t(spark, root, S.STORES)
    customers_n = stores.count() * CUSTOMERS_PER_STORE
    orders_n = customers_n * ORDERS_PER_CUSTOMER
    wh = ingest.open_warehouse(spark, location or scratch_path(spark, "generated"))
    return generate.generate_dataset(
        wh,
        _t(spark, root, S.CATEGORIES),
        stores,
        customers=customers_n,
        orders=orders_n,
        reviews=int(orders_n * REVIEWS_PER_ORDER),
    )


def sample_group_member(spark: SparkSession, root: str) -> DataFrame:
    """Each stored order gets a uniformly chosen employee of its store, or NULL."""
    return sampling.sample_group_member(
        _orders(spark, root).select("order_id", "store_id"),
        _t(spark, root, S.EMPLOYEES),
        "store_id",
        "employee_id",
        "order_id",
        generate.DEFAULT_SEED,
    )


def sample_distinct_per_row(spark: SparkSession, root: str) -> DataFrame:
    """Each stored order gets a basket of one to five distinct products."""
    orders = _orders(spark, root).select("order_id")
    return sampling.sample_distinct_per_row(
        orders,
        _t(spark, root, S.PRODUCTS).select("product_id", "price"),
        "product_id",
        uniform_int(generate.DEFAULT_SEED, "basket-size", 1, 5, "order_id"),
        "order_id",
        generate.DEFAULT_SEED,
        max_k=5,
    )


def sample_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Each stored order gets a status drawn 88/7/5."""
    return sampling.sample_categorical(
        _orders(spark, root).select("order_id"),
        "order_id",
        generate.STATUSES,
        generate.STATUS_WEIGHTS,
        generate.DEFAULT_SEED,
        "order-status",
        out="status",
    )
