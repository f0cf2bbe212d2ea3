"""Demand per product for the next four weeks.

Single products sell sparsely and unevenly, while all sales together follow a
steady trend. A forecast is therefore the expected total, carried on along its
recent growth, times the product's share of past sales. Older periods count less;
how fast they fade is the one thing fitted: the setting that would have forecast
the latest known period best is used.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import is_completed
from tillroll.operators.joins import hashed

START = dt.date(2026, 7, 5)
DAYS = 28
# Periods that a forecast looks at, and how many of them show the growth.
HISTORY = 13
GROWTH_PERIODS = 6
# Periods after which a sale counts half as much.
HALF_LIVES = (2, 4, 8, 100)
# Orders whose lines one task brings together.
TASK_ORDERS = 250_000


def period_units(
    products: DataFrame, order_items: DataFrame, orders: DataFrame, start: dt.date, first: int, last: int
) -> DataFrame:
    """Units sold per product in numbered periods of 28 days: product_id, u<first> .. u<last>.

    Period 0 begins at `start`, period 1 ends the day before it. Repeated rows of an
    order or a line are copies and count once.
    """
    begin = start - dt.timedelta(DAYS * last)
    end = start + dt.timedelta(DAYS * (1 - first))
    # Lines pack tightly when shuffled, so tasks are sized by orders instead of bytes.
    tasks = max(orders.sparkSession.sparkContext.defaultParallelism, orders.count() // TASK_ORDERS)
    dated = (
        orders.where(is_completed() & (F.col("order_date") >= begin) & (F.col("order_date") < end))
        .select("order_id", "order_date").repartition(tasks, "order_id")
        .groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    )
    # Copies of a line share its order, so dropping them reuses the join's partitioning.
    lines = (
        order_items.where("quantity > 0").select("order_id", "order_item_id", "product_id", "quantity")
        .repartition(tasks, "order_id").join(hashed(dated), "order_id").dropDuplicates(["order_id", "order_item_id"])
    )
    period = F.ceil(F.datediff(F.lit(start), "order_date") / DAYS)
    sums = [F.sum(F.when(period == k, F.col("quantity"))).alias(f"u{k}") for k in range(first, last + 1)]
    sold = lines.groupBy("product_id").agg(*sums)
    return products.select("product_id").join(sold, "product_id", "left").fillna(0, sold.columns[1:])


def _shares(totals: dict[int, float], origin: int, half_life: float) -> Column:
    """Forecast for the period before period `origin`, from that one and older ones."""
    periods = range(origin, origin + HISTORY)
    weights = {k: 0.5 ** ((k - origin) / half_life) for k in periods}
    known = sum(weights[k] * totals[k] for k in periods)
    if not known:
        return F.lit(0.0)
    before = totals[origin + GROWTH_PERIODS]
    growth = (totals[origin] / before) ** (1 / GROWTH_PERIODS) if totals[origin] and before else 1.0
    units = reduce(Column.__add__, (F.col(f"u{k}") * F.lit(weights[k]) for k in periods))
    return units * F.lit(growth * totals[origin] / known)


def _fitted(units: DataFrame) -> Column:
    """The forecast for period 0 with the half-life that forecasts period 1 best."""
    known = range(1, HISTORY + 2)
    totals = dict(zip(known, units.agg(*(F.coalesce(F.sum(f"u{k}"), F.lit(0)) for k in known)).first(), strict=True))
    errors = units.agg(*(F.sum(F.abs(_shares(totals, 2, h) - F.col("u1"))) for h in HALF_LIVES)).first()
    best = min(range(len(HALF_LIVES)), key=lambda i: errors[i] or 0.0)
    return _shares(totals, 1, HALF_LIVES[best])


def demand_forecast(
    products: DataFrame, order_items: DataFrame, orders: DataFrame, start: dt.date = START
) -> DataFrame:
    """(product_id, forecast_units): expected units of every product in the 28 days from `start`.

    Only completed orders dated before `start` are read. Needs a checkpoint folder.
    """
    units = period_units(products, order_items, orders, start, 1, HISTORY + 1).checkpoint()
    return units.select("product_id", _fitted(units).alias("forecast_units"))


def forecast_errors(
    products: DataFrame, order_items: DataFrame, orders: DataFrame, start: dt.date = START, periods: int = 3
) -> DataFrame:
    """How far forecasts were off: start, units_sold, forecast_error, repeat_error.

    One row for each of the `periods` starts up to `start`, 28 days apart. An error
    sums the units by which products were missed; `repeat_error` is that of taking
    the 28 days before as forecast.
    """
    rows = []
    for back in range(periods):
        day = start - dt.timedelta(DAYS * back)
        units = period_units(products, order_items, orders, day, 0, HISTORY + 1).checkpoint()
        rows.append(
            units.agg(
                F.lit(day).alias("start"), F.sum("u0").alias("units_sold"),
                F.sum(F.abs(_fitted(units) - F.col("u0"))).alias("forecast_error"),
                F.sum(F.abs(F.col("u1") - F.col("u0"))).alias("repeat_error"),
            )
        )
    return reduce(DataFrame.unionByName, rows)
