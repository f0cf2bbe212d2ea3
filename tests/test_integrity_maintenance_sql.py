"""Integrity rules and feed maintenance equal their reference SQL on real tables."""

from __future__ import annotations

import pytest
from tillroll import catalog as C
from tillroll.operators import integrity as I


def test_every_rule_fires_on_real_tables(spark, sf001):
    rules = {r.rule for r in C.integrity_violations(spark, sf001).select("rule").distinct().collect()}
    assert rules == {
        "primary_key",
        "not_null",
        "unique",
        "foreign_key",
        "allowed_values",
        "positive",
        "range",
    }


def test_apply_defaults_fills_only_missing_columns(spark):
    from tillroll import schema as S

    made_up = spark.createDataFrame(
        [(1, "Saw", 1, "20.00", "15.00")],
        "product_id long, product_name string, category_id long, price string, cost string",
    )
    out = I.apply_defaults(made_up, S.PRODUCTS)
    assert [(f.name, f.dataType) for f in out.schema.fields] == [
        (f.name, f.dataType) for f in S.SCHEMAS[S.PRODUCTS].fields
    ]
    assert out.collect()[0]["stock_qty"] == 0
    with_null = spark.createDataFrame(
        [(1, None)], "order_id long, total_amount decimal(10,2)"
    ).selectExpr(
        "order_id", "1L AS customer_id", "1L AS store_id", "CAST(NULL AS BIGINT) AS employee_id",
        "DATE'2024-01-01' AS order_date", "'completed' AS status", "total_amount",
    )
    kept = I.apply_defaults(with_null, S.ORDERS).collect()[0]
    assert kept["total_amount"] is None
