"""Forecasts and scores: better than the plain guess, and blind to the future they predict."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tillroll import catalog as C
from tillroll import schema as S
from tillroll.plans import demand, repurchase
from tillroll.sources.tables import scan_table


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_repeating_the_last_weeks(spark, data_root, folder):
    for row in C.demand_forecast_errors(spark, f"{data_root}/{folder}").collect():
        assert 0 < row.forecast_error < row.repeat_error


def test_forecasts_cover_every_product_and_ignore_later_orders(spark, sf0001):
    products, lines, orders = (scan_table(spark, sf0001, t) for t in (S.PRODUCTS, S.ORDER_ITEMS, S.ORDERS))
    start = dt.date(2026, 3, 1)
    found = demand.demand_forecast(products, lines, orders, start)
    assert found.count() == products.count() and found.where("forecast_units is null or forecast_units < 0").isEmpty()
    past = orders.where(F.col("order_date") < start)
    assert rows_of(demand.demand_forecast(products, lines, past, start)) == rows_of(found)
    none = demand.demand_forecast(products, lines, orders.limit(0), start)
    assert {r.forecast_units for r in none.collect()} == {0.0}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_repurchase_scores_rank_buyers_and_match_the_share(spark, data_root, folder):
    row = C.repurchase_quality(spark, f"{data_root}/{folder}").first()
    assert row.ranked_right >= 0.66
    assert abs(row.mean_score - row.came_back) <= 0.1


def test_repurchase_scores_ignore_later_orders(spark, sf0001):
    orders = scan_table(spark, sf0001, S.ORDERS)
    scores = repurchase.repurchase_scores(orders)
    past = orders.where(F.col("order_date") <= repurchase.CUT)
    assert scores.count() == past.where("status = 'completed'").select("customer_id").distinct().count()
    close = scores.alias("a").join(repurchase.repurchase_scores(past).alias("b"), "customer_id")
    assert close.where("a.score is null or abs(a.score - b.score) > 1e-9").isEmpty()
    assert repurchase.repurchase_scores(orders.limit(0)).count() == 0
