"""Customer records that belong to one person, merged into accounts by email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money
from tillroll.functions.predicates import is_completed


def account_map(customers: DataFrame) -> DataFrame:
    """(customer_id, account_id) of every customer.

    Customers share an account when their emails agree but for case and outer
    spaces; it is named after the smallest customer_id. An empty email joins nobody.
    """
    address = F.lower(F.trim("email"))
    known = customers.select("customer_id", F.when(address != "", address).alias("_email"))
    # Few addresses are shared, so customers are joined with those only.
    shared = (
        known.where("_email is not null").groupBy("_email")
        .agg(F.min("customer_id").alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    )
    return known.join(shared, "_email", "left").select(
        "customer_id", F.coalesce("_first", "customer_id").alias("account_id")
    )


def account_values(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per account: account_id, members, orders, lifetime_value.

    `accounts` is an `account_map`. Completed orders count once however often their row
    is stored; orders of unknown customers are ignored.
    """
    bought = (
        orders.where(is_completed()).groupBy("order_id")
        .agg(F.min("customer_id").alias("customer_id"), F.min("total_amount").alias("total_amount"))
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_value"))
    )
    return accounts.join(bought, "customer_id", "left").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
        money(F.coalesce(F.sum("_value"), F.lit(0))).alias("lifetime_value"),
    )


# Reference SQL over tables registered under their stored names.
UNIFY_CUSTOMERS_SQL = """
WITH a AS (
  SELECT customer_id, min(customer_id) OVER (
           PARTITION BY coalesce(nullif(lower(trim(email, ' ')), ''), 'none of ' || customer_id)) AS account_id
  FROM shop_customers),
o AS (SELECT DISTINCT order_id, customer_id, total_amount FROM shop_orders WHERE status = 'completed')
SELECT account_id, count(DISTINCT a.customer_id) AS members, count(o.order_id) AS orders,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(38,2)) AS lifetime_value
FROM a LEFT JOIN o USING (customer_id) GROUP BY 1
"""
