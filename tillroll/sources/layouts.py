"""Physical layouts that save work for later readers.

* Orders partitioned by order month and sorted by order date: a filter on the
  month reads only its folder, and one on the date skips the other months by the
  date ranges that Parquet files record.
* Order lines bucketed and sorted by order_id: joins and groupings on
  order_id reuse the bucket layout instead of shuffling the line table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.functions.dates import month_label

# A bucket of order lines is then about 100 MB of Parquet.
ROWS_PER_BUCKET = 10_000_000
LEAST_BUCKETS = 16

ORDER_MONTH = "order_month"
ORDERS_BY_MONTH_SCHEMA = T.StructType(
    list(S.SCHEMAS[S.ORDERS].fields) + [T.StructField(ORDER_MONTH, T.StringType(), True)]
)


def write_orders_by_month(orders: DataFrame, path: str, max_records_per_file: int = 5_000_000):
    """Writes orders under one folder per order month (NULL dates under a NULL month).

    Rows are range-partitioned on (date, order_id) first: a busy month is spread over
    several tasks, every task writes few files, and a file covers few days.
    """
    with_month = orders.withColumn(ORDER_MONTH, month_label("order_date"))
    (
        with_month.repartitionByRange("order_date", "order_id")
        .sortWithinPartitions(ORDER_MONTH, "order_date")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(ORDER_MONTH)
        .parquet(path)
    )


def read_orders_by_month(
    spark: SparkSession,
    path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Reads month-partitioned orders, optionally from `start` to `end` inclusive.

    The dates become a filter on the month too, so other months' folders are not listed.
    """
    df = spark.read.schema(ORDERS_BY_MONTH_SCHEMA).parquet(path)
    if start is not None:
        df = df.where((F.col("order_date") >= start) & (F.col(ORDER_MONTH) >= start.strftime("%Y-%m")))
    if end is not None:
        df = df.where((F.col("order_date") <= end) & (F.col(ORDER_MONTH) <= end.strftime("%Y-%m")))
    return df.select(*ORDERS_BY_MONTH_SCHEMA.fieldNames())


def write_key_bucketed(
    df: DataFrame, table_name: str, path: str, buckets: int | None = None, key: str = "order_id"
) -> DataFrame:
    """Saves `df` as a named table bucketed and sorted by `key`; returns the table.

    Without `buckets` their number follows the row count. Rows are dealt by key
    before the write, so a bucket is one file, or several where a key makes it large.
    """
    if buckets is None:
        buckets = max(LEAST_BUCKETS, -(-df.count() // ROWS_PER_BUCKET))
    (
        df.hint("rebalance", buckets, key)
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .format("parquet")
        .saveAsTable(table_name)
    )
    return df.sparkSession.table(table_name)


# Reference SQL over tables registered under their stored names.
ORDERS_BY_MONTH_SQL = "SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM shop_orders"
BUCKETED_ORDER_ITEMS_SQL = "SELECT * FROM shop_order_items"
