"""Reading the stored retail tables with their declared schemas.

A table is a Parquet folder or file named after it under a root path. Reads
always pass the declared schema, so nothing is inferred; the stored schema is
compared with the declaration first, because Parquet readers otherwise widen
types or fill missing columns with NULL without a word.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S


FILES_AT_ONCE = 32


class SchemaMismatch(ValueError):
    """A stored table whose columns or types differ from its declaration."""


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def check_schema(table: str, found, declared=None) -> None:
    """Raises SchemaMismatch naming the table and the first offending column."""
    declared = declared or S.SCHEMAS[table]
    found_types = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in found_types:
            raise SchemaMismatch(f"{table}: column {field.name} is missing")
        if found_types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name} is {found_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extra = [name for name in found_types if name not in declared.fieldNames()]
    if extra:
        raise SchemaMismatch(f"{table}: column {extra[0]} is not declared")


def scan_table(
    spark: SparkSession, root: str, table: str, every_file: bool = False, path: str | None = None
) -> DataFrame:
    """Reads a stored table with its declared columns, order and types.

    One file's columns are compared with the declaration; with `every_file` those of
    each file, so that none of them can hide a missing column or a narrower type.
    """
    path = path or table_path(root, table)
    rows = spark.read.schema(S.SCHEMAS[table]).parquet(path)
    files = rows.inputFiles() if every_file else []
    if len(files) <= 1:
        check_schema(table, spark.read.parquet(path).schema)
        return rows
    # Merging the files' schemas would lose the differences, so each is read by itself: one
    # short task a file, many at a time.
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        for found in pool.map(lambda file: spark.read.parquet(file).schema, files):
            check_schema(table, found)
    return rows


@dataclass(frozen=True)
class Dataset:
    """The eight retail tables plus the feed of late order lines."""

    categories: DataFrame
    stores: DataFrame
    employees: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    reviews: DataFrame
    item_feed: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name.removeprefix("shop_"))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in S.RETAIL_TABLES}


def load_dataset_tables(
    spark: SparkSession, root: str, every_file: bool = False, with_feed: bool = True
) -> Dataset:
    """Scans all tables under `root` with their declared schemas."""
    frames = {
        name.removeprefix("shop_"): scan_table(spark, root, name, every_file)
        for name in S.RETAIL_TABLES
    }
    feed = scan_table(spark, root, S.ITEM_FEED, every_file) if with_feed else None
    return Dataset(item_feed=feed, **frames)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table by name, schema checked against a single footer."""
    return scan_table(spark, root, table)
