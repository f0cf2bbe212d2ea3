"""Physical plans keep the work distributed and inside the JVM.

No Python UDF, no cartesian or nested-loop join, scans that read only the
needed columns with pushed filters, and no single-partition exchange over
customer- or line-sized data.
"""

from __future__ import annotations

import pytest

from tillroll import catalog as C

REPORTS = [
    "kpi_overview",
    "monthly_revenue",
    "category_margin",
    "store_leaderboard",
    "customer_order_stats",
    "customer_ltv",
    "customer_cohorts",
    "cohort_activity",
    "cohort_retention",
    "daily_revenue",
    "revenue_running_total",
    "revenue_moving_avg",
    "revenue_yoy",
    "product_sales",
    "top_products_per_category",
    "product_review_stats",
    "product_performance",
    "reconcile_order_totals",
    "integrity_violations",
    "feed_decisions",
    "decrement_stock",
    "recalc_order_totals",
    "rfm_scores",
]

# Reports whose unpartitioned windows run over rows bounded by the calendar.
CALENDAR_BOUNDED = {"revenue_running_total", "revenue_moving_avg", "revenue_yoy"}


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_distributed_and_jvm_only(spark, sf001, name):
    plan = _plan(getattr(C, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"
    if name not in CALENDAR_BOUNDED:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" not in line:
                continue
            child = lines[i + 1]
            # Allowed: partial aggregates (one row per task) and the
            # per-partition counts of a global ranking (one row per partition).
            bounded = "partial_" in child or "keys=[_part" in child
            assert bounded, f"{name} moves rows into one partition: {child.strip()[:120]}"


def test_scans_prune_columns_and_push_the_status_filter(spark, sf001):
    plan = _plan(C.kpi_overview(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in plan
    assert "ReadSchema: struct<status:string,total_amount:decimal(10,2)>" in plan


def test_line_table_is_aggregated_before_dimension_joins(spark, sf001):
    df = C.product_sales(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # The products scan joins the per-product aggregate, not the raw lines.
    first_join = optimized.index("Join")
    assert "Aggregate" in optimized[first_join:]


def test_rank_filter_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(C.top_products_per_category(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_buyers_use_a_per_task_top_k(spark, sf001):
    plan = _plan(C.rfm_customers(spark, sf001))
    assert "TakeOrderedAndProject(limit=50" in plan


def test_foreign_key_check_reads_the_line_table_without_a_shuffle(spark, sf001):
    from tillroll import schema as S
    from tillroll.operators import integrity
    from tillroll.sources.tables import scan_table

    ref = next(r for r in S.REFERENCES if r.child == S.ORDER_ITEMS and r.column == "product_id")
    df = integrity.check_foreign_key(
        scan_table(spark, sf001, S.ORDER_ITEMS), scan_table(spark, sf001, S.PRODUCTS), ref
    )
    plan = _plan(df)
    assert plan.count("Exchange") == 0 or "BroadcastHashJoin" in plan
    assert "LeftSemi" in plan and "SortMergeJoin" not in plan


def test_orphan_references_are_found_without_a_join(spark):
    from tillroll import schema as S
    from tillroll.operators import integrity

    ref = next(r for r in S.REFERENCES if r.child == S.ORDER_ITEMS and r.column == "order_id")
    lines = spark.createDataFrame([(1,), (1,), (2,), (7,), (7,), (None,)], "order_id long")
    orders = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "order_id long")
    orphans = integrity.orphan_values(lines, orders, ref)
    assert "Join" not in _plan(orphans) and "Sort" not in _plan(orphans)
    assert [r.order_id for r in orphans.collect()] == [7]


def test_not_null_check_skips_row_groups_without_nulls(spark, sf001):
    from tillroll import schema as S
    from tillroll.operators import integrity
    from tillroll.sources.tables import scan_table

    plan = _plan(integrity.check_not_null(scan_table(spark, sf001, S.ORDER_ITEMS), S.ORDER_ITEMS))
    assert "PushedFilters: [Or(" in plan and "IsNull(quantity)" in plan
