"""Products bought together: every pair that shares a basket, and its lift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import is_completed


def products_bought_together(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per pair of products that share a completed order.

    A basket is the set of products of one completed order. `baskets` counts those
    with both products; `lift` compares that with the count expected if the two were
    bought independently. Needs a checkpoint folder.
    """
    # One shuffle by order brings a basket together; pairs are made inside it and
    # counted in each task before they move, so a product found in a tenth of all
    # baskets adds no more shuffled rows than any other.
    completed = orders.where(is_completed()).select("order_id").distinct()
    baskets = (
        order_items.where("product_id is not null").select("order_id", "product_id")
        .join(completed, "order_id", "left_semi")
        .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
    )
    # A product paired with itself counts its own baskets, and the pair of nulls all baskets.
    single = baskets.select(F.explode(F.concat(F.array(F.lit(None).cast("long")), "basket")).alias("product_a"), "basket")
    partners = F.when(F.col("product_a").isNull(), F.array(F.lit(None).cast("long"))).otherwise(
        F.filter("basket", lambda b: b >= F.col("product_a"))
    )
    counts = (
        single.select("product_a", F.explode(partners).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")).checkpoint()
    )
    total = counts.where("product_a is null").agg(F.coalesce(F.max("baskets"), F.lit(0))).first()[0]
    own = counts.where("product_a = product_b")
    return (
        counts.where("product_a < product_b")
        .join(own.select("product_a", F.col("baskets").alias("_a")), "product_a")
        .join(own.select("product_b", F.col("baskets").alias("_b")), "product_b")
        .select(
            "product_a", "product_b", "baskets",
            (F.col("baskets").cast("double") * total / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
        )
    )


# Reference SQL over tables registered under their stored names.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM shop_order_items
  WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status = 'completed')),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b)
         / (CAST(any_value(p.n) AS DOUBLE) * any_value(q.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN p ON p.product_id = x.product_id JOIN p q ON q.product_id = y.product_id
GROUP BY 1, 2
"""
