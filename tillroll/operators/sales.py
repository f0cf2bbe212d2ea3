"""Order-line aggregates shared by the product and category reports.

An order line is matched to every completed order row carrying its order_id
(stored orders can repeat verbatim), so each line carries a weight: the number
of completed rows of its order. Counting those rows per order first keeps the
join with the line table one-to-one, and aggregating lines per product before
any dimension join shrinks the largest table to one row per product; the hot
product's lines collapse in the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.predicates import is_completed


def completed_multiplicity(orders: DataFrame) -> DataFrame:
    """(order_id, n_completed): how many completed rows each order_id has."""
    return (
        orders.where(is_completed())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_completed"))
    )


def weighted_lines(order_items: DataFrame, orders: DataFrame, completed_only: bool) -> DataFrame:
    """Order lines with a `weight` column.

    completed_only: weight = completed rows of the order; lines of orders
    without one drop out. Otherwise weight = max(1, completed rows), which
    counts every line at least once whatever its order's status or existence.
    """
    counts = completed_multiplicity(orders)
    lines = order_items.select("order_id", "product_id", "quantity", "unit_price")
    if completed_only:
        joined = lines.join(counts, "order_id", "inner")
        weight = F.col("n_completed")
    else:
        joined = lines.join(counts, "order_id", "left")
        weight = F.coalesce(F.col("n_completed"), F.lit(1))
    return joined.select("product_id", "quantity", "unit_price", weight.alias("weight"))


def product_line_totals(order_items: DataFrame, orders: DataFrame, completed_only: bool = True):
    """Per product: units, exact line revenue and the units that carry a price.

    units = sum(weight * quantity); revenue = sum(weight * quantity * unit_price)
    with NULL terms skipped; priced_units = units over lines whose price is set,
    so that sum(quantity * (unit_price - cost)) = revenue - cost * priced_units.
    """
    lines = weighted_lines(order_items, orders, completed_only)
    wq = (F.col("weight") * F.col("quantity")).cast(T.DecimalType(20, 0))
    return lines.groupBy("product_id").agg(
        F.sum(F.col("weight") * F.col("quantity")).alias("units"),
        F.sum(wq * F.col("unit_price")).alias("revenue"),
        F.sum(F.when(F.col("unit_price").isNotNull(), wq)).alias("priced_units"),
    )


def profit_of(revenue: str = "revenue", priced_units: str = "priced_units", cost: str = "cost"):
    """Gross profit of a product's lines at its current cost; NULL when cost is unknown."""
    return F.col(revenue) - F.col(cost) * F.col(priced_units)


def product_line_totals_both(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed-only and all-status per-product totals from one pass over the lines.

    Columns: product_id; units, revenue, priced_units and `matched` (whether
    any line has a completed order row) for completed orders; units_all and
    revenue_all where every line counts at least once. A product whose lines
    match no completed order has matched = false and NULL completed sums.
    """
    counts = completed_multiplicity(orders)
    lines = order_items.select("order_id", "product_id", "quantity", "unit_price").join(
        counts, "order_id", "left"
    )
    k = F.coalesce(F.col("n_completed"), F.lit(0))
    hit = k > 0
    kq = (k * F.col("quantity")).cast(T.DecimalType(20, 0))
    wq = (F.greatest(k, F.lit(1)) * F.col("quantity")).cast(T.DecimalType(20, 0))
    return lines.groupBy("product_id").agg(
        F.sum(F.when(hit, k * F.col("quantity"))).alias("units"),
        F.sum(F.when(hit, kq * F.col("unit_price"))).alias("revenue"),
        F.sum(F.when(hit & F.col("unit_price").isNotNull(), kq)).alias("priced_units"),
        F.max(hit).alias("matched"),
        F.sum(F.greatest(k, F.lit(1)) * F.col("quantity")).alias("units_all"),
        F.sum(wq * F.col("unit_price")).alias("revenue_all"),
    )


def completed_view(both: DataFrame) -> DataFrame:
    """The completed-only totals of `product_line_totals_both`, as product_line_totals gives them."""
    return both.where("matched").select("product_id", "units", "revenue", "priced_units")


def all_status_view(both: DataFrame) -> DataFrame:
    """The all-status totals of `product_line_totals_both`."""
    return both.select(
        "product_id",
        F.col("units_all").alias("units"),
        F.col("revenue_all").alias("revenue"),
    )
