"""Invariants that hold for any dataset, checked on real tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tillroll import catalog as C


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or Decimal(0)


def test_revenue_adds_up_across_reports(spark, sf001):
    total = C.kpi_overview(spark, sf001).first()["total_revenue"]
    assert _sum(C.monthly_revenue(spark, sf001), "revenue") == total
    assert _sum(C.store_leaderboard(spark, sf001), "revenue") <= total
    assert _sum(C.rfm_segment_summary(spark, sf001), "segment_revenue") == total
    assert _sum(C.revenue_yoy(spark, sf001), "revenue") == total
    assert C.revenue_running_total(spark, sf001).orderBy(F.desc("order_date")).first()[
        "running_total"
    ] == total
    # Completed line revenue is the same whichever report sums it.
    margin = _sum(C.category_margin(spark, sf001), "revenue")
    assert margin == _sum(C.product_performance_completed(spark, sf001), "revenue")


def test_buyers_add_up(spark, sf001):
    buyers = C.customer_order_stats(spark, sf001).count()
    assert _sum(C.rfm_segment_summary(spark, sf001), "customers") == buyers
    retention = C.cohort_retention(spark, sf001)
    month0 = retention.where("month_number = 0")
    assert _sum(month0, "active_customers") == buyers
    assert {r.retention_pct for r in month0.collect()} == {Decimal("100.0")}
    assert retention.agg(F.max("retention_pct")).first()[0] == Decimal("100.0")


@pytest.mark.parametrize("score", ["recency_score", "frequency_score", "monetary_score"])
def test_quintile_sizes_differ_by_at_most_one(spark, sf001, score):
    sizes = Counter(r[score] for r in C.rfm_scores(spark, sf001).select(score).collect())
    assert set(sizes) == {1, 2, 3, 4, 5}
    ordered = [sizes[t] for t in range(1, 6)]
    assert max(ordered) - min(ordered) <= 1
    assert ordered == sorted(ordered, reverse=True)


@pytest.mark.parametrize(
    "name", ["rfm_scores", "cohort_retention", "top_products_per_category", "feed_decisions"]
)
def test_results_do_not_depend_on_partition_count(spark, sf001, name):
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of(getattr(C, name)(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
