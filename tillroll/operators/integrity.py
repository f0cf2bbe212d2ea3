"""Integrity rules of the retail schema as data-quality jobs.

Parquet enforces no key, NOT NULL or CHECK constraint, so each rule here
returns the violating rows in one shape: (table_name, rule, column_name,
row_key, bad_value). row_key is the row's first-column value; bad_value is
the offending value as text, NULL for a NULL. An empty union means the
dataset satisfies every declared constraint.

Skew: keys are counted with a partial (map-side) aggregate before anything is
joined back, so a value carried by a third of all rows collapses early.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.operators.joins import key_stats, semi_join_by_keys, semi_join_sized
from tillroll.session import checkpoint_dir

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("rule", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("row_key", T.LongType(), True),
        T.StructField("bad_value", T.StringType(), True),
    ]
)


def _violations(
    df: DataFrame, table: str, rule: str, column: Column | str, bad_value: Column
) -> DataFrame:
    key = S.primary_key(table)
    column_name = F.lit(column) if isinstance(column, str) else column
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        column_name.alias("column_name"),
        F.col(key).cast("long").alias("row_key"),
        bad_value.cast("string").alias("bad_value"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_key(df: DataFrame, table: str) -> DataFrame:
    """Key values on two or more rows, with their row count; NULL keys always."""
    key = S.primary_key(table)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    bad = counts.where(F.col(key).isNull() | (F.col("_rows") > 1))
    return _violations(bad, table, "primary_key", key, F.col("_rows"))


def check_not_null(df: DataFrame, table: str) -> DataFrame:
    """One row per (row, mandatory column) holding NULL; a single scan per table."""
    columns = S.mandatory_columns(table)
    flagged = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    # Arrays are only made for rows with a NULL; Parquet skips row groups without one.
    faulty = df.where(reduce(Column.__or__, [F.col(c).isNull() for c in columns]))
    exploded = faulty.select(S.primary_key(table), F.explode(flagged).alias("_column"))
    return _violations(exploded, table, "not_null", F.col("_column"), F.lit(None))


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows whose non-null value occurs on another row too (case-sensitive)."""
    shared = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(column)
    )
    clashing = semi_join_by_keys(df, shared, column)
    return _violations(clashing, table, "unique", column, F.col(column))


def orphan_values(child: DataFrame, parent: DataFrame, ref: S.Reference) -> DataFrame:
    """Distinct non-null reference values of the child that match no parent key.

    References and keys are grouped together in one pass, so neither is sorted for a join.
    """
    keys = parent.select(F.col(ref.parent_key).alias(ref.column), F.lit(True).alias("_known"))
    referencing = child.select(ref.column, F.lit(False).alias("_known"))
    values = referencing.union(keys).where(F.col(ref.column).isNotNull())
    return values.groupBy(ref.column).agg(F.max("_known").alias("_known")).where("not _known").select(ref.column)


def check_foreign_key(child: DataFrame, parent: DataFrame, ref: S.Reference) -> DataFrame:
    """Child rows whose non-null reference matches no parent key.

    The distinct reference values are checked against the parent keys first
    (a hot value collapses in the partial aggregate); the few orphan values
    then pick the child rows, broadcast after a size check, so the child
    table itself is never shuffled for the check.
    """
    orphans = semi_join_by_keys(child, orphan_values(child, parent, ref), ref.column)
    return _violations(orphans, ref.child, "foreign_key", ref.column, F.col(ref.column))


def check_allowed_values(df: DataFrame, table: str, column: str, values) -> DataFrame:
    """Non-null values outside the allowed list; NULL is left to check_not_null."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
    return _violations(bad, table, "allowed_values", column, F.col(column))


def check_positive(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values that are zero or negative."""
    bad = df.where(F.col(column) <= 0)
    return _violations(bad, table, "positive", column, F.col(column))


def check_range(df: DataFrame, table: str, column: str, lo: int = 1, hi: int = 5) -> DataFrame:
    """Non-null values outside lo..hi inclusive."""
    bad = df.where((F.col(column) < lo) | (F.col(column) > hi))
    return _violations(bad, table, "range", column, F.col(column))


# The dataset-wide forms below take a mapping of stored table name to DataFrame.


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_primary_key(tables[t], t) for t in S.RETAIL_TABLES])


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_not_null(tables[t], t) for t in S.RETAIL_TABLES])


def unique_email_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return check_unique(tables[S.CUSTOMERS], S.CUSTOMERS, "email")


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """All nine references; one job finds and stores the orphan keys of all of them."""
    tagged = [
        orphan_values(tables[r.child], tables[r.parent], r).select(
            F.lit(i).alias("_ref"), F.col(r.column).alias("_key")
        )
        for i, r in enumerate(S.REFERENCES)
    ]
    orphans = _union(tagged)
    checkpoint_dir(orphans.sparkSession)
    orphans = orphans.checkpoint()
    stats = {row["_ref"]: row for row in orphans.groupBy("_ref").agg(*key_stats("_key")).collect()}
    frames = []
    for i, ref in enumerate(S.REFERENCES):
        keys = orphans.where(F.col("_ref") == i).select(F.col("_key").alias(ref.column))
        rows = semi_join_sized(tables[ref.child], keys, ref.column, stats.get(i))
        frames.append(_violations(rows, ref.child, "foreign_key", ref.column, F.col(ref.column)))
    return _union(frames)


def order_status_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return check_allowed_values(tables[S.ORDERS], S.ORDERS, "status", S.ORDER_STATUSES)


def positive_quantity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return check_positive(tables[S.ORDER_ITEMS], S.ORDER_ITEMS, "quantity")


def rating_range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    lo, hi = S.RATING_RANGE
    return check_range(tables[S.REVIEWS], S.REVIEWS, "rating", lo, hi)


def integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every declared constraint, as one multiset union."""
    return _union(
        [
            primary_key_violations(tables),
            not_null_violations(tables),
            unique_email_violations(tables),
            foreign_key_violations(tables),
            order_status_violations(tables),
            positive_quantity_violations(tables),
            rating_range_violations(tables),
        ]
    )


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Declared column order and types; an omitted defaulted column becomes 0.

    Only a missing column is filled: a present column keeps its NULLs, which
    remain violations of the NOT NULL rule.
    """
    defaults = S.DEFAULTS.get(table, {})
    cols = []
    for field in S.SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"{table}: column {field.name} is missing and has no default")
    return df.select(*cols)


# Reference SQL over tables registered under their stored names, built from
# the same declarations; each rule is a plain filter or anti join.
def _sql_select(table: str, rule: str, column: str, bad: str, where: str, tail: str = "") -> str:
    key = S.primary_key(table)
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, {column} AS column_name, "
        f"CAST({key} AS BIGINT) AS row_key, CAST({bad} AS VARCHAR) AS bad_value "
        f"FROM {table} {where} {tail}"
    )


PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    _sql_select(
        t,
        "primary_key",
        f"'{S.primary_key(t)}'",
        "count(*)",
        "",
        f"GROUP BY {S.primary_key(t)} HAVING {S.primary_key(t)} IS NULL OR count(*) > 1",
    )
    for t in S.RETAIL_TABLES
)

NOT_NULL_SQL = "\nUNION ALL\n".join(
    _sql_select(t, "not_null", f"'{c}'", "NULL", f"WHERE {c} IS NULL")
    for t in S.RETAIL_TABLES
    for c in S.mandatory_columns(t)
)

UNIQUE_EMAIL_SQL = _sql_select(
    S.CUSTOMERS,
    "unique",
    "'email'",
    "email",
    "WHERE email IN (SELECT email FROM shop_customers WHERE email IS NOT NULL "
    "GROUP BY email HAVING count(*) > 1)",
)

FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    _sql_select(
        r.child,
        "foreign_key",
        f"'{r.column}'",
        f"c.{r.column}",
        f"c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_key} = c.{r.column})",
    )
    for r in S.REFERENCES
)

ORDER_STATUS_SQL = _sql_select(
    S.ORDERS,
    "allowed_values",
    "'status'",
    "status",
    "WHERE status IS NOT NULL AND status NOT IN ("
    + ", ".join(f"'{v}'" for v in S.ORDER_STATUSES)
    + ")",
)

POSITIVE_QUANTITY_SQL = _sql_select(
    S.ORDER_ITEMS, "positive", "'quantity'", "quantity", "WHERE quantity <= 0"
)

RATING_RANGE_SQL = _sql_select(
    S.REVIEWS,
    "range",
    "'rating'",
    "rating",
    f"WHERE rating < {S.RATING_RANGE[0]} OR rating > {S.RATING_RANGE[1]}",
)

INTEGRITY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"({q})"
    for q in (
        PRIMARY_KEYS_SQL,
        NOT_NULL_SQL,
        UNIQUE_EMAIL_SQL,
        FOREIGN_KEYS_SQL,
        ORDER_STATUS_SQL,
        POSITIVE_QUANTITY_SQL,
        RATING_RANGE_SQL,
    )
)

APPLY_DEFAULTS_PRODUCTS_SQL = "SELECT * FROM shop_products"
