"""Sales trends over days and months of completed orders.

Each trend first aggregates orders to one row per day or month. The date
span of the business, not the data volume, bounds those rows, so the
unpartitioned windows below run over a few thousand rows at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_of_year_label, year_label
from tillroll.functions.money import money, round_ratio, round_ratio_sql
from tillroll.functions.predicates import is_completed


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Exact completed revenue per order_date with sales."""
    return (
        orders.where(is_completed())
        .groupBy("order_date")
        .agg(money(F.sum("total_amount")).alias("revenue"))
    )


def revenue_running_total(orders: DataFrame) -> DataFrame:
    """Daily revenue with its cumulative sum over all earlier days."""
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily_revenue(orders)
        .withColumn("running_total", money(F.sum("revenue").over(upto)))
        .orderBy("order_date")
    )


def _moving_avg(daily: DataFrame, frame: Window) -> DataFrame:
    mean = round_ratio(F.sum("revenue").over(frame), F.count("revenue").over(frame), 2, num_scale=2)
    return daily.withColumn("moving_avg_7d", mean).orderBy("order_date")


def revenue_moving_avg(orders: DataFrame, n: int = 7) -> DataFrame:
    """Mean revenue of this and the n - 1 preceding sales days (rows, not calendar days)."""
    frame = Window.orderBy("order_date").rowsBetween(1 - n, Window.currentRow)
    return _moving_avg(daily_revenue(orders), frame)


def revenue_moving_avg_calendar(orders: DataFrame, n: int = 7) -> DataFrame:
    """Mean revenue of the sales days within the trailing n calendar days."""
    daily = daily_revenue(orders).withColumn("_day", F.unix_date("order_date"))
    frame = Window.orderBy("_day").rangeBetween(1 - n, Window.currentRow)
    return _moving_avg(daily, frame).drop("_day")


def _monthly(orders: DataFrame) -> DataFrame:
    return (
        orders.where(is_completed())
        .groupBy(year_label("order_date").alias("yr"), month_of_year_label("order_date").alias("mo"))
        .agg(money(F.sum("total_amount")).alias("revenue"))
    )


def _growth(frame: DataFrame) -> DataFrame:
    growth = round_ratio(
        (F.col("revenue") - F.col("revenue_prev_year")) * F.lit(100),
        F.col("revenue_prev_year"),
        1,
        num_scale=2,
        den_scale=2,
    )
    return frame.withColumn("yoy_growth_pct", growth).orderBy("mo", "yr")


def revenue_yoy(orders: DataFrame) -> DataFrame:
    """Monthly revenue against the same month of the latest earlier year with sales."""
    by_month = Window.partitionBy("mo").orderBy("yr")
    monthly = _monthly(orders).withColumn("revenue_prev_year", F.lag("revenue").over(by_month))
    return _growth(monthly)


def revenue_yoy_adjacent(orders: DataFrame) -> DataFrame:
    """Monthly revenue against the same month exactly one year earlier."""
    by_month = Window.partitionBy("mo").orderBy("yr")
    prev_year = F.lag(F.col("yr").cast("int")).over(by_month)
    prev = F.when(prev_year == F.col("yr").cast("int") - 1, F.lag("revenue").over(by_month))
    return _growth(_monthly(orders).withColumn("revenue_prev_year", prev))


# Reference SQL over tables registered under their stored names.
DAILY_REVENUE_SQL = """
SELECT order_date, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM shop_orders WHERE status = 'completed' GROUP BY order_date
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT order_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY order_date) AS DECIMAL(38,2)) AS running_total
FROM ({DAILY_REVENUE_SQL}) ORDER BY order_date
"""


def _moving_avg_sql(frame: str) -> str:
    mean = round_ratio_sql("s", "c", 2, num_scale=2)
    return f"""
SELECT order_date, revenue, {mean} AS moving_avg_7d FROM (
  SELECT order_date, revenue,
         sum(revenue) OVER (ORDER BY order_date {frame}) AS s,
         count(revenue) OVER (ORDER BY order_date {frame}) AS c
  FROM ({DAILY_REVENUE_SQL}))
ORDER BY order_date
"""


REVENUE_MOVING_AVG_SQL = _moving_avg_sql("ROWS BETWEEN 6 PRECEDING AND CURRENT ROW")
REVENUE_MOVING_AVG_CALENDAR_SQL = _moving_avg_sql(
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW"
)

_MONTHLY_SQL = """
SELECT strftime(order_date, '%Y') AS yr, strftime(order_date, '%m') AS mo,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM shop_orders WHERE status = 'completed' GROUP BY 1, 2
"""
_GROWTH_SQL = round_ratio_sql("100 * (revenue - revenue_prev_year)", "revenue_prev_year", 1, 2, 2)

REVENUE_YOY_SQL = f"""
SELECT yr, mo, revenue, revenue_prev_year, {_GROWTH_SQL} AS yoy_growth_pct FROM (
  SELECT yr, mo, revenue, lag(revenue) OVER (PARTITION BY mo ORDER BY yr) AS revenue_prev_year
  FROM ({_MONTHLY_SQL}))
ORDER BY mo, yr
"""

REVENUE_YOY_ADJACENT_SQL = f"""
SELECT yr, mo, revenue, revenue_prev_year, {_GROWTH_SQL} AS yoy_growth_pct FROM (
  SELECT m.yr, m.mo, m.revenue, p.revenue AS revenue_prev_year
  FROM ({_MONTHLY_SQL}) m
  LEFT JOIN ({_MONTHLY_SQL}) p ON p.mo = m.mo AND CAST(p.yr AS INTEGER) = CAST(m.yr AS INTEGER) - 1)
ORDER BY mo, yr
"""
