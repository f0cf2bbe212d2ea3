"""Publishing the sound part of raw retail tables as one clean version.

Tables are cleaned parents first, and a row's references are looked up among the
parent rows that were kept. A rejected row therefore takes everything that refers
to it along, in one pass over each table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.operators import integrity
from tillroll.operators.joins import with_flag
from tillroll.plans.publishing import load_dataset
from tillroll.session import checkpoint_dir
from tillroll.sources.store import Warehouse

# Tables whose rows may be stored several times; rows of one key are copies.
COPIED = (S.ORDERS, S.ORDER_ITEMS)
REJECTED_ROWS = "rejected_rows"
REJECTED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("table_name", "rule", "column_name", "row")]
)
SUMMARY_SCHEMA = "table_name string, rows_read long, copies long, rejected long, published long"


def with_first_fault(rows: DataFrame, table: str, stored: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """`rows` with `rule` and `column_name` of the first constraint that each breaks, null if none.

    `stored` is the table as it was read, whose references are the same, and `kept` has
    the clean rows of the tables that this one refers to.
    """
    optional = S.OPTIONAL_COLUMNS.get(table, frozenset())
    faults = [(F.col(c).isNull(), "not_null", c) for c in S.columns(table) if c not in optional]
    if table == S.ORDERS:
        faults.append((~F.col("status").isin(*S.ORDER_STATUSES), "allowed_values", "status"))
    elif table == S.ORDER_ITEMS:
        faults.append((F.col("quantity") <= 0, "positive", "quantity"))
    elif table == S.REVIEWS:
        faults.append((~F.col("rating").between(*S.RATING_RANGE), "range", "rating"))
    for ref in S.REFERENCES:
        if ref.child == table:
            # Stored, since they are measured first and then joined.
            checkpoint_dir(rows.sparkSession)
            orphans = integrity.orphan_values(stored, kept[ref.parent], ref).checkpoint()
            rows = with_flag(rows, orphans, ref.column, f"_no_{ref.column}")
            faults.append((F.col(f"_no_{ref.column}"), "foreign_key", ref.column))
    fault = F.coalesce(*(F.when(bad, F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column"))) for bad, r, c in faults))
    judged = rows.withColumn("_fault", fault)
    if table == S.CUSTOMERS:
        # Of sound customers who share an email the smallest id stays.
        shared = judged.where("_fault is null").groupBy("email").agg(
            F.min("customer_id").alias("_owner"), F.count(F.lit(1)).alias("_rows")
        )
        judged = judged.join(shared.where("_rows > 1").drop("_rows"), "email", "left").withColumn(
            "_fault", F.coalesce("_fault", F.when(
                F.col("customer_id") > F.col("_owner"), F.struct(F.lit("unique").alias("rule"), F.lit("email").alias("column"))
            ))
        )
    return judged.select(*S.columns(table), F.col("_fault.rule").alias("rule"), F.col("_fault.column").alias("column_name"))


def publish_clean_dataset(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Publishes the rows that satisfy every constraint; returns the counts of each table.

    Repeated rows of an order or a line are removed and omitted stock and totals
    become 0; other values stay as stored. `rejected_rows` keeps each rejected row as
    JSON with a rule it breaks. All tables become visible together, after all
    constraints were checked on what was written; the version before stays readable.
    """
    spark = wh.spark
    wh.schemas[REJECTED_ROWS] = REJECTED_SCHEMA
    kept: dict[str, DataFrame] = {}
    parts: dict[str, list[str]] = {}
    counts = []
    for table in S.RETAIL_TABLES:
        rows = single = tables[table]
        if table in COPIED:
            single = rows.dropDuplicates([S.primary_key(table)])
        single = single.fillna(S.DEFAULTS.get(table, {})) if table in S.DEFAULTS else single
        judged = with_first_fault(single, table, rows, kept).withColumn("sound", F.col("rule").isNull())
        # Sound and rejected rows are written once, to folders of their own.
        path = f"{wh.root}/{table}/cleaned-{uuid.uuid4().hex}"
        judged.write.partitionBy("sound").parquet(path)
        schema = T.StructType([*judged.schema.fields])
        written = spark.read.schema(schema).parquet(path)
        found = dict(map(tuple, written.groupBy("sound").count().collect()))
        parts[table] = [f"{path}/sound=true"] if found.get(True) else []
        kept[table] = wh.read_parts(table, parts[table])
        if found.get(False):
            rejected = written.where("not sound").select(
                F.lit(table).alias("table_name"), "rule", "column_name", F.to_json(F.struct(*S.columns(table))).alias("row")
            )
            parts.setdefault(REJECTED_ROWS, []).append(wh.write_part(REJECTED_ROWS, rejected))
        read = rows.count()
        counts.append((table, read, read - sum(found.values()), found.get(False, 0), found.get(True, 0)))
    violations, version = load_dataset(wh, kept, {REJECTED_ROWS: [], **parts})
    if version is None:
        raise RuntimeError(f"cleaned data violates a constraint: {violations.first()}")
    return spark.createDataFrame(counts, SUMMARY_SCHEMA)


# Reference SQL over tables registered under their stored names.
PUBLISH_CLEAN_DATASET_SQL = """
WITH categories AS (SELECT * FROM shop_categories WHERE category_id IS NOT NULL AND category_name IS NOT NULL),
stores AS (SELECT * FROM shop_stores s WHERE COLUMNS(s.*) IS NOT NULL),
employees AS (SELECT * FROM shop_employees e WHERE COLUMNS(e.*) IS NOT NULL AND store_id IN (SELECT store_id FROM stores)),
products AS (
  SELECT * FROM shop_products WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
  AND cost IS NOT NULL AND category_id IN (SELECT category_id FROM categories)),
sound_customers AS (SELECT * FROM shop_customers c WHERE COLUMNS(c.*) IS NOT NULL),
customers AS (SELECT min(customer_id) AS customer_id FROM sound_customers GROUP BY email),
orders AS (
  SELECT DISTINCT order_id FROM shop_orders WHERE status IN ('completed', 'cancelled', 'returned')
  AND order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
  AND store_id IN (SELECT store_id FROM stores)
  AND (employee_id IS NULL OR employee_id IN (SELECT employee_id FROM employees))),
items AS (
  SELECT DISTINCT order_item_id FROM shop_order_items WHERE quantity > 0 AND unit_price IS NOT NULL
  AND order_id IN (SELECT order_id FROM orders) AND product_id IN (SELECT product_id FROM products)),
reviews AS (
  SELECT review_id FROM shop_reviews WHERE review_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND review_date IS NOT NULL
  AND product_id IN (SELECT product_id FROM products) AND customer_id IN (SELECT customer_id FROM customers)),
sizes AS (
  SELECT 'shop_categories' AS t, (SELECT count(*) FROM shop_categories) AS n, 0 AS copies, (SELECT count(*) FROM categories) AS ok
  UNION ALL SELECT 'shop_stores', (SELECT count(*) FROM shop_stores), 0, (SELECT count(*) FROM stores)
  UNION ALL SELECT 'shop_employees', (SELECT count(*) FROM shop_employees), 0, (SELECT count(*) FROM employees)
  UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products), 0, (SELECT count(*) FROM products)
  UNION ALL SELECT 'shop_customers', (SELECT count(*) FROM shop_customers), 0, (SELECT count(*) FROM customers)
  UNION ALL SELECT 'shop_orders', count(*), count(*) - count(DISTINCT order_id), (SELECT count(*) FROM orders) FROM shop_orders
  UNION ALL SELECT 'shop_order_items', count(*), count(*) - count(DISTINCT order_item_id), (SELECT count(*) FROM items) FROM shop_order_items
  UNION ALL SELECT 'shop_reviews', (SELECT count(*) FROM shop_reviews), 0, (SELECT count(*) FROM reviews))
SELECT t AS table_name, n AS rows_read, CAST(copies AS BIGINT) AS copies, n - copies - ok AS rejected, ok AS published FROM sizes
"""
