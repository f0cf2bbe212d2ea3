"""Cohort reports: buyers grouped by the calendar month of their first completed order.

Completed orders are first reduced to distinct (customer, month) pairs; the
map-side partial aggregate collapses even the heaviest buyer to one row per
month. Each buyer's first month then comes from a window over that buyer's
months, which avoids joining the order table back to a per-buyer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, month_label
from tillroll.functions.money import round_ratio
from tillroll.functions.predicates import is_completed


def _label_of_index(index: F.Column) -> F.Column:
    """'yyyy-MM' of a month index (year * 12 + month)."""
    year = F.floor((index - 1) / 12).cast("int")
    month = (index - year * 12).cast("int")
    return F.format_string("%04d-%02d", year, month)


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Each buyer's first completed order date and its month."""
    return (
        orders.where(is_completed())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
        .withColumn("cohort_month", month_label("first_order_date"))
    )


def _active_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, month index, cohort month index) of completed orders."""
    active = (
        orders.where(is_completed())
        .select("customer_id", month_index("order_date").alias("month_idx"))
        .distinct()
    )
    per_buyer = Window.partitionBy("customer_id")
    return active.withColumn("cohort_idx", F.min("month_idx").over(per_buyer))


def _cohort_cells(orders: DataFrame) -> DataFrame:
    cells = (
        _active_months(orders)
        .groupBy("cohort_idx", (F.col("month_idx") - F.col("cohort_idx")).alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return cells.select(
        _label_of_index(F.col("cohort_idx")).alias("cohort_month"),
        F.col("month_number").cast("long").alias("month_number"),
        "active_customers",
    )


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Distinct active buyers per cohort month and months since the first purchase."""
    return _cohort_cells(orders).orderBy("cohort_month", "month_number")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Cohort activity with cohort size and retained percent (month 0 is 100)."""
    activity = _cohort_cells(orders)
    # One row per (cohort, month) cell: a window per cohort is small.
    per_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(per_cohort)
    return (
        activity.withColumn("cohort_size", size)
        .withColumn(
            "retention_pct",
            round_ratio(F.col("active_customers") * F.lit(100), F.col("cohort_size"), 1),
        )
        .orderBy("cohort_month", "month_number")
    )


# Reference SQL over tables registered under their stored names.
CUSTOMER_COHORTS_SQL = """
SELECT customer_id, min(order_date) AS first_order_date, strftime(min(order_date), '%Y-%m') AS cohort_month
FROM shop_orders WHERE status = 'completed' GROUP BY customer_id
"""
