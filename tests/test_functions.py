"""Exact half-up ratios and calendar helpers against plain Python arithmetic."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_offset
from tillroll.functions.money import percent, round_ratio


def _expected(num: Decimal, den: Decimal, digits: int):
    if den == 0:
        return None
    return (num / den).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)


def test_round_ratio_is_exact_half_up(spark):
    rng = random.Random(5)
    cases = [
        (Decimal("0.05"), 10, 2),  # an exact half: 0.005 rounds up
        (Decimal("-0.05"), 10, 2),  # and away from zero when negative
        (Decimal("1.00"), 3, 2),
        (Decimal("2.00"), 3, 2),
        (Decimal("0.00"), 7, 2),
        (Decimal("5.00"), 0, 2),  # zero denominator gives NULL
        (Decimal("99999999.99"), 7, 2),
    ]
    for _ in range(300):
        num = Decimal(rng.randint(-10**9, 10**9)).scaleb(-2)
        den = rng.choice([rng.randint(1, 50), rng.randint(1, 10**6), -rng.randint(1, 99)])
        cases.append((num, den, rng.choice([1, 2])))
    df = spark.createDataFrame(
        [(str(n), d, k) for n, d, k in cases], "num string, den long, digits int"
    ).withColumn("num", F.col("num").cast("decimal(12,2)"))
    got = {}
    for digits in (1, 2):
        rows = df.where(F.col("digits") == digits).select(
            "num", "den", round_ratio(F.col("num"), F.col("den"), digits, num_scale=2).alias("r")
        ).collect()
        for r in rows:
            got[(r.num, r.den, digits)] = r.r
    for num, den, digits in cases:
        assert got[(num, den, digits)] == _expected(num, Decimal(den), digits), (num, den, digits)


def test_percent_of_decimals(spark):
    df = spark.createDataFrame([("1.00", "3.00"), ("2.50", "0.00"), ("-1.00", "8.00")], "a string, b string")
    df = df.select(F.col("a").cast("decimal(10,2)").alias("a"), F.col("b").cast("decimal(10,2)").alias("b"))
    got = [r.p for r in df.select(percent(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [Decimal("33.3"), None, Decimal("-12.5")]


def test_month_offset_ignores_the_day(spark):
    pairs = [
        (dt.date(2023, 1, 31), dt.date(2023, 2, 1), 1),
        (dt.date(2023, 2, 1), dt.date(2023, 2, 28), 0),
        (dt.date(2023, 12, 31), dt.date(2024, 1, 1), 1),
        (dt.date(2023, 1, 15), dt.date(2025, 1, 14), 24),
    ]
    df = spark.createDataFrame(pairs, "start date, d date, want int")
    out = df.select(month_offset("d", "start").alias("got"), "want", month_label("d").alias("m"))
    for row in out.collect():
        assert row.got == row.want
    assert [r.m for r in out.collect()] == ["2023-02", "2023-02", "2024-01", "2025-01"]
