"""Samplers and generators: exact properties, agreement with brute force, partition invariance."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tillroll import schema as S
from tillroll.functions.random import categorical, uniform
from tillroll.operators import integrity, ranking, sampling
from tillroll.plans import generate
from tillroll.sources.tables import scan_table


def _with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return rows_of(fn())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("n", [1, 4, 5, 7, 23, 60])
def test_ntile_equals_builtin_at_several_partition_counts(spark, n):
    from pyspark.sql import Window

    # Made-up measures with heavy ties and a NULL.
    df = spark.createDataFrame(
        [(i, None if i == 3 else i % 3) for i in range(n)], "id long, v long"
    )
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    builtin = df.withColumn("t", F.ntile(5).over(Window.orderBy(*order)).cast("int"))
    for parts in (1, 3, 8):
        ours = ranking.with_ntile(df, 5, order, "t", num_partitions=parts)
        assert rows_of(ours) == rows_of(builtin)


def test_prefix_sum_equals_brute_force(spark):
    df = spark.range(0, 500).select(F.col("id"), (F.col("id") % 7).alias("w"))
    out = {r.id: r.s for r in ranking.with_prefix_sum(df, [F.col("id").asc()], "w", "s").collect()}
    running = 0
    for i in range(500):
        assert out[i] == running
        running += i % 7


def test_weighted_sampling_follows_weights(spark):
    # Made-up rows: one row carries a third of the weight, one carries none.
    rows = spark.createDataFrame(
        [(1, 5.0), (2, 0.0), (3, 2.5), (4, 2.5), (5, 0.5)], "k long, weight double"
    )
    draws = spark.range(1, 20001).withColumnRenamed("id", "draw")
    picked = sampling.sample_weighted(rows, "k", "weight", draws, "draw", 7)
    counts = Counter(r.k for r in picked.select("k").collect())
    assert sum(counts.values()) == 20000
    assert 2 not in counts
    total = 10.5
    for k, w in [(1, 5.0), (3, 2.5), (4, 2.5), (5, 0.5)]:
        assert abs(counts[k] / 20000 - w / total) < 0.02


def test_tiny_weights_are_drawn_in_proportion(spark):
    # Made-up weights: far below any fixed precision, and spread over many magnitudes.
    rows = spark.createDataFrame(
        [(1, 1e-9), (2, 3e-9), (3, 1e-300), (4, None), (5, float("nan")), (6, float("inf")), (7, -1.0)],
        "k long, weight double",
    )
    draws = spark.range(1, 20001).withColumnRenamed("id", "draw")
    picked = sampling.sample_weighted(rows, "k", "weight", draws, "draw", 7)
    counts = Counter(r.k for r in picked.collect())
    assert set(counts) == {1, 2} and sum(counts.values()) == 20000
    assert abs(counts[1] / 20000 - 0.25) < 0.02
    with pytest.raises(ValueError, match="positive weight"):
        sampling.sample_weighted(rows.where("k = 4"), "k", "weight", draws, "draw", 7)


def test_a_row_with_a_third_of_the_weight_is_spread_over_join_keys(spark, monkeypatch):
    monkeypatch.setattr(sampling, "DRAWS_PER_COPY", 100)
    # Made-up rows: the first weighs half as much as all others together.
    n = 200_000
    rows = spark.range(n).select(
        F.col("id").alias("k"), F.when(F.col("id") == 0, (n - 1) / 2).otherwise(1.0).alias("weight")
    )
    draws = spark.range(30_000).withColumnRenamed("id", "draw")
    picked = sampling.sample_weighted(rows, "k", "weight", draws, "draw", 3).cache()
    assert picked.count() == picked.select("draw").distinct().count() == 30_000
    assert abs(picked.where("k = 0").count() / 30_000 - 1 / 3) < 0.02


def test_group_member_is_uniform_within_group_or_null(spark):
    rows = spark.range(1, 3001).select(F.col("id").alias("r"), (F.col("id") % 3).alias("g"))
    # Made-up members: group 0 has three, group 1 has one, group 2 none.
    members = spark.createDataFrame([(0, 10), (0, 11), (0, 12), (1, 20)], "g long, m long")
    out = sampling.sample_group_member(rows, members, "g", "m", "r", 3).collect()
    assert len(out) == 3000
    by_group = {0: Counter(), 1: Counter(), 2: Counter()}
    for row in out:
        by_group[row.g][row.m] += 1
    assert set(by_group[0]) == {10, 11, 12} and min(by_group[0].values()) > 250
    assert set(by_group[1]) == {20}
    assert set(by_group[2]) == {None}


def test_distinct_picks_are_distinct_and_cover_the_pool(spark):
    rows = spark.range(1, 2001).withColumnRenamed("id", "r")
    pool = spark.range(100, 110).withColumnRenamed("id", "p")
    out = sampling.sample_distinct_per_row(rows, pool, "p", 4, "r", 11).collect()
    baskets: dict[int, list[int]] = {}
    for row in out:
        baskets.setdefault(row.r, []).append(row.p)
    assert len(baskets) == 2000
    assert all(len(b) == 4 == len(set(b)) for b in baskets.values())
    hits = Counter(p for b in baskets.values() for p in b)
    assert set(hits) == set(range(100, 110)) and min(hits.values()) > 650
    small = sampling.sample_distinct_per_row(
        rows.limit(5), pool.limit(2), "p", 4, "r", 11
    ).groupBy("r").count().collect()
    assert {r["count"] for r in small} == {2}


def test_more_distinct_picks_than_one_digest_holds(spark):
    rows = spark.range(500).withColumnRenamed("id", "r")
    pool = spark.range(100, 130).withColumnRenamed("id", "p")
    out = sampling.sample_distinct_per_row(rows, pool, "p", 20, "r", 11)
    counts = out.groupBy("r").agg(F.count("*").alias("n"), F.countDistinct("p").alias("d")).collect()
    assert len(counts) == 500 and {(c.n, c.d) for c in counts} == {(20, 20)}
    hits = {r.p: r["count"] for r in out.groupBy("p").count().collect()}
    assert len(hits) == 30 and min(hits.values()) > 280 and max(hits.values()) < 390


def test_categorical_proportions(spark):
    df = spark.range(0, 50000).withColumn(
        "s", categorical(uniform(42, "status", "id"), generate.STATUSES, generate.STATUS_WEIGHTS)
    )
    counts = {r.s: r["count"] for r in df.groupBy("s").count().collect()}
    for label, weight in zip(generate.STATUSES, generate.STATUS_WEIGHTS):
        assert abs(counts[label] / 50000 - weight) < 0.01


def test_generation_is_clean_and_partition_invariant(spark, sf0001):
    cats = scan_table(spark, sf0001, S.CATEGORIES)
    stores = scan_table(spark, sf0001, S.STORES)

    def build():
        return generate.generate_tables(cats, stores, customers=300, orders=1500, reviews=400)

    tables = build()
    assert integrity.integrity_violations(tables).isEmpty()
    orders, lines = tables[S.ORDERS], tables[S.ORDER_ITEMS]
    assert orders.count() == 1500 and tables[S.REVIEWS].count() == 400
    assert tables[S.PRODUCTS].count() == cats.select("category_id").distinct().count() * 5
    ids = sorted(r.order_item_id for r in lines.select("order_item_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    per_order = lines.groupBy("order_id").count().agg(F.min("count"), F.max("count")).first()
    assert 1 <= per_order[0] and per_order[1] <= 5
    for name in (S.PRODUCTS, S.EMPLOYEES, S.ORDERS, S.ORDER_ITEMS, S.REVIEWS):
        assert _with_partitions(spark, 3, lambda: build()[name]) == _with_partitions(
            spark, 13, lambda: build()[name]
        )


def test_generated_customers_have_unique_emails(spark, sf0001):
    from tillroll import catalog as C

    people = C.generate_customers(spark, sf0001)
    stored = scan_table(spark, sf0001, S.CUSTOMERS).count()
    assert people.count() == stored == people.select("email").distinct().count()
    tables = {S.CUSTOMERS: people}
    assert integrity.unique_email_violations(tables).isEmpty()
    assert integrity.check_not_null(people, S.CUSTOMERS).isEmpty()
