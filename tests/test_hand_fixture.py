"""Reports on a tiny hand-built dataset whose expected rows were worked out by hand.

The rows are made up for the test: five customers, three categories (one
empty), five products, three stores (one idle), seven orders of every status
and nine lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll import schema as S
from tillroll.operators import integrity
from tillroll.plans import cohorts, trends
from tillroll.sources.tables import Dataset

D = Decimal

ROWS = {
    S.CUSTOMERS: [
        (1, "Ann", "Lee", "ann@example.com", "Norway", dt.date(2023, 1, 1)),
        (2, "Bo", "Kim", "bo@example.com", "Italy", dt.date(2023, 1, 2)),
        (3, "Cy", "Ray", "cy@example.com", "Norway", dt.date(2023, 6, 1)),
        (4, "Di", "Fox", "di@example.com", "Peru", dt.date(2024, 1, 1)),
        (5, "Ed", "Poe", "ed@example.com", "Peru", dt.date(2024, 1, 2)),
    ],
    S.CATEGORIES: [(1, "Tools"), (2, "Games"), (3, "Empty")],
    S.PRODUCTS: [
        (1, "Hammer", 1, D("12.00"), D("6.00"), 10),
        (2, "Saw", 1, D("20.00"), D("15.00"), 5),
        (3, "Dice", 2, D("5.00"), D("2.00"), 3),
        (4, "Cards", 2, D("8.00"), D("4.00"), 7),
        (5, "Nail", 1, D("5.00"), D("1.00"), 100),
    ],
    S.STORES: [(1, "North", "Oslo", "Norway"), (2, "South", "Rome", "Italy"), (3, "Idle", "Lima", "Peru")],
    S.EMPLOYEES: [
        (1, "Eve Ash", "Cashier", dt.date(2022, 1, 1), 1),
        (2, "Max Oak", "Cashier", dt.date(2022, 6, 1), 2),
    ],
    S.ORDERS: [
        (1, 1, 1, 1, dt.date(2023, 1, 31), "completed", D("40.00")),
        (2, 1, 1, None, dt.date(2023, 2, 1), "completed", D("20.00")),
        (3, 2, 2, 2, dt.date(2023, 1, 31), "completed", D("25.00")),
        (4, 2, 2, 2, dt.date(2025, 1, 15), "completed", D("10.00")),
        (5, 3, 1, 1, dt.date(2024, 2, 10), "completed", D("30.00")),
        (6, 4, 2, 2, dt.date(2024, 3, 1), "cancelled", D("50.00")),
        (7, 1, 1, 1, dt.date(2024, 4, 1), "returned", D("20.00")),
    ],
    S.ORDER_ITEMS: [
        (1, 1, 1, 2, D("10.00")),
        (2, 1, 2, 1, D("20.00")),
        (3, 2, 1, 2, D("10.00")),
        (4, 3, 2, 1, D("20.00")),
        (5, 3, 5, 1, D("5.00")),
        (6, 4, 3, 2, D("5.00")),
        (7, 5, 3, 6, D("5.00")),
        (8, 6, 1, 5, D("10.00")),
        (9, 7, 2, 1, D("20.00")),
    ],
    S.REVIEWS: [
        (1, 1, 1, 5, dt.date(2023, 3, 1)),
        (2, 1, 2, 4, dt.date(2023, 3, 2)),
        (3, 1, 5, 4, dt.date(2024, 3, 3)),
        (4, 4, 3, 2, dt.date(2024, 3, 4)),
    ],
}


@pytest.fixture(scope="module")
def ds(spark) -> Dataset:
    frames = {
        t.removeprefix("shop_"): spark.createDataFrame(rows, S.SCHEMAS[t]) for t, rows in ROWS.items()
    }
    return Dataset(**frames)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_cohorts(ds):
    assert rows(cohorts.cohort_activity(ds.orders)) == [
        ("2023-01", 0, 2),
        ("2023-01", 1, 1),
        ("2023-01", 24, 1),
        ("2024-02", 0, 1),
    ]
    assert rows(cohorts.cohort_retention(ds.orders)) == [
        ("2023-01", 0, 2, 2, D("100.0")),
        ("2023-01", 1, 1, 2, D("50.0")),
        ("2023-01", 24, 1, 2, D("50.0")),
        ("2024-02", 0, 1, 1, D("100.0")),
    ]


def test_trends(ds):
    days = [dt.date(2023, 1, 31), dt.date(2023, 2, 1), dt.date(2024, 2, 10), dt.date(2025, 1, 15)]
    revenue = [D("65.00"), D("20.00"), D("30.00"), D("10.00")]
    assert rows(trends.revenue_running_total(ds.orders)) == list(
        zip(days, revenue, [D("65.00"), D("85.00"), D("115.00"), D("125.00")])
    )
    assert rows(trends.revenue_moving_avg(ds.orders)) == list(
        zip(days, revenue, [D("65.00"), D("42.50"), D("38.33"), D("31.25")])
    )
    assert [r[2] for r in rows(trends.revenue_moving_avg(ds.orders, n=2))] == [
        D("65.00"), D("42.50"), D("25.00"), D("20.00"),
    ]
    assert [r[2] for r in rows(trends.revenue_moving_avg_calendar(ds.orders))] == [
        D("65.00"), D("42.50"), D("30.00"), D("10.00"),
    ]
    assert rows(trends.revenue_yoy(ds.orders)) == [
        ("2023", "01", D("65.00"), None, None),
        ("2025", "01", D("10.00"), D("65.00"), D("-84.6")),
        ("2023", "02", D("20.00"), None, None),
        ("2024", "02", D("30.00"), D("20.00"), D("50.0")),
    ]
    adjacent = rows(trends.revenue_yoy_adjacent(ds.orders))
    assert adjacent[1] == ("2025", "01", D("10.00"), None, None)


def test_one_fault_per_rule(spark, ds):
    # Made-up faults: a repeated order, a NULL country, a shared email, a line
    # for a missing product, a misspelt status, a zero quantity, ratings 0 and 6.
    tables = {t: getattr(ds, t.removeprefix("shop_")) for t in S.RETAIL_TABLES}
    extra_orders = spark.createDataFrame(
        [(1, 1, 1, 1, dt.date(2023, 1, 31), "Completed", D("40.00"))], S.SCHEMAS[S.ORDERS]
    )
    extra_customers = spark.createDataFrame(
        [(6, "Al", "Bo", "ann@example.com", None, dt.date(2024, 1, 1)),
         (7, "Cy", "Do", "ANN@example.com", "Peru", dt.date(2024, 1, 1))],
        S.SCHEMAS[S.CUSTOMERS],
    )
    extra_lines = spark.createDataFrame(
        [(12, 1, 99, 1, D("1.00")), (13, 1, 1, 0, D("1.00"))], S.SCHEMAS[S.ORDER_ITEMS]
    )
    extra_reviews = spark.createDataFrame(
        [(5, 1, 1, 0, dt.date(2024, 1, 1)), (6, 1, 1, 6, dt.date(2024, 1, 1))],
        S.SCHEMAS[S.REVIEWS],
    )
    tables[S.ORDERS] = tables[S.ORDERS].unionByName(extra_orders)
    tables[S.CUSTOMERS] = tables[S.CUSTOMERS].unionByName(extra_customers)
    tables[S.ORDER_ITEMS] = tables[S.ORDER_ITEMS].unionByName(extra_lines)
    tables[S.REVIEWS] = tables[S.REVIEWS].unionByName(extra_reviews)
    found = sorted(rows(integrity.integrity_violations(tables)), key=str)
    assert found == sorted(
        [
            (S.ORDERS, "primary_key", "order_id", 1, "2"),
            (S.CUSTOMERS, "not_null", "country", 6, None),
            (S.CUSTOMERS, "unique", "email", 1, "ann@example.com"),
            (S.CUSTOMERS, "unique", "email", 6, "ann@example.com"),
            (S.ORDER_ITEMS, "foreign_key", "product_id", 12, "99"),
            (S.ORDERS, "allowed_values", "status", 1, "Completed"),
            (S.ORDER_ITEMS, "positive", "quantity", 13, "0"),
            (S.REVIEWS, "range", "rating", 5, "0"),
            (S.REVIEWS, "range", "rating", 6, "6"),
        ],
        key=str,
    )
    clean = {t: getattr(ds, t.removeprefix("shop_")) for t in S.RETAIL_TABLES}
    assert integrity.integrity_violations(clean).isEmpty()


def test_one_pass_product_totals_equal_the_separate_ones(spark, sf001):
    from tests.oracle import rows_of
    from tillroll.operators import sales
    from tillroll.sources.tables import scan_table

    items, orders = scan_table(spark, sf001, S.ORDER_ITEMS), scan_table(spark, sf001, S.ORDERS)
    both = sales.product_line_totals_both(items, orders)
    assert rows_of(sales.completed_view(both)) == rows_of(
        sales.product_line_totals(items, orders, completed_only=True)
    )
    assert rows_of(sales.all_status_view(both)) == rows_of(
        sales.product_line_totals(items, orders, completed_only=False).select(
            "product_id", "units", "revenue"
        )
    )
