"""Delivering report rows as delimited text with a header line.

The target folder holds the files of the latest export, so that any reader of the
folder gets exactly that. A new export is first written completely to a hidden
folder beside them; then its files take the place of the earlier ones, which move
to a hidden folder. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def _as_text(df: DataFrame) -> DataFrame:
    """Every value as plain text: ISO dates, decimals with their scale, NULL stays NULL."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def export_report(df: DataFrame, path: str, fmt: str = "csv", delimiter: str = ",") -> str:
    """Writes the rows to the folder `path`, in place of an earlier export, and returns it."""
    path = path.rstrip("/")
    name = uuid.uuid4().hex
    new, replaced = f"{path}/_new-{name}", f"{path}/_replaced-{name}"
    writer = _as_text(df).write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS).option("sep", delimiter)
    writer.save(new)

    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        found = fs.globStatus(hadoop.Path(f"{source}/part-*"))
        if found:
            fs.mkdirs(hadoop.Path(target))
        for file in found:
            at = hadoop.Path(target, file.getPath().getName())
            if not fs.rename(file.getPath(), at):
                raise OSError(f"cannot write {at}")

    move(path, replaced)
    move(new, path)
    return path


def read_export(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """The latest export read back as text columns named by its header."""
    return spark.read.options(**CSV_OPTIONS).option("sep", delimiter).csv(path)


# Reference SQL for the monthly revenue export, every value as text.
MONTHLY_REVENUE_EXPORT_SQL = """
SELECT month, CAST(revenue AS VARCHAR) AS revenue, CAST(orders AS VARCHAR) AS orders FROM (
  SELECT strftime(order_date, '%Y-%m') AS month,
         CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue, count(*) AS orders
  FROM shop_orders WHERE status = 'completed' GROUP BY 1)
"""
