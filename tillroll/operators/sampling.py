"""Reproducible sampling operators that run distributed.

Every draw is a hashed uniform of (seed, purpose, row key), so the same seed
gives the same rows whatever the partitioning or cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.random import DIGEST_SLICES, categorical, digest, uniform, uniform_slice
from tillroll.operators.ranking import with_position, with_prefix_sum

TICKETS = 1 << 24  # a row's least number of tickets: weights are exact to this precision
DRAWS_PER_COPY = 100_000  # expected draws that one copy of a heavily weighted row answers


def sample_categorical(
    df: DataFrame, key: str, labels: Sequence, weights: Sequence[float], seed: int, purpose: str,
    out: str = "label",
) -> DataFrame:
    """Adds a label drawn with the given relative weights (e.g. statuses 88/7/5)."""
    return df.withColumn(out, categorical(uniform(seed, purpose, key), labels, weights))


def _weight_classes(ranged: DataFrame, draws: int) -> dict[str, list]:
    """What a draw needs to know of each weight class, as parallel lists.

    A class holds the weights within a factor of two of each other, so there are
    never more than the 2,100 exponents of a double. Light classes come first:
    their share of the line of draws lies near zero, where doubles are dense.
    """
    rows = (
        ranged.groupBy("_class")
        .agg(F.min("_start").alias("start"), F.sum("_tickets").alias("tickets"))
        .orderBy("_class")
        .collect()
    )
    if not rows:
        raise ValueError("sample_weighted needs at least one row with positive weight")
    heaviest = rows[-1]["_class"]
    scale = [2.0 ** (r["_class"] - heaviest) for r in rows]
    total = math.fsum(r["tickets"] * s for r, s in zip(rows, scale))
    shares = [r["tickets"] * s / total for r, s in zip(rows, scale)]
    top_share = [2 * TICKETS * s / total for s in scale]
    return {
        "class": [r["_class"] for r in rows],
        "start": [r["start"] for r in rows],
        "tickets": [r["tickets"] for r in rows],
        "upper": list(accumulate(shares)),
        "copies": [max(1, math.ceil(draws * min(1.0, t) / DRAWS_PER_COPY)) for t in top_share],
    }


def sample_weighted(
    rows: DataFrame,
    key: str,
    weight: str,
    draws: DataFrame,
    draw_key: str,
    seed: int,
    purpose: str = "weighted",
) -> DataFrame:
    """For each row of `draws`, picks a row of `rows` with probability proportional to `weight`.

    Draws are with replacement. Weights that are NULL, zero, negative or not
    finite are never drawn; no positive weight is too small.

    A draw first picks a class of similar weights, then a ticket of that class.
    Every row holds between TICKETS and twice as many tickets, so a distributed
    prefix sum gives it an interval that touches at most three buckets of the
    ticket line, and an equi-join on the bucket finds the row. Rows that expect
    many draws are listed in several copies and their draws are dealt over them,
    so no join key gathers the draws of a row with a third of the weight.
    Returns the draws' columns plus the chosen row's columns.
    """
    w = F.col(weight).cast("double")
    exponent = F.least(F.floor(F.log2(w)), F.lit(1023)).cast("int")
    tickets = (
        rows.where((w > 0) & (w < float("inf")))
        .withColumn("_class", exponent)
        .withColumn("_tickets", F.floor(w / F.pow(F.lit(2.0), F.col("_class")) * TICKETS).cast("long"))
    )
    order = [F.col("_class").asc(), F.col(key).asc(), F.xxhash64(*rows.columns).asc()]
    ranged = with_prefix_sum(tickets, order, "_tickets", "_start")
    classes = _weight_classes(ranged, draws.count())
    of_class = {name: F.lit(values) for name, values in classes.items()}

    copies = F.element_at(of_class["copies"], F.array_position(of_class["class"], F.col("_class")).cast("int"))
    first, last = F.col("_start"), F.col("_start") + F.col("_tickets") - 1
    listed = (
        ranged.withColumn("_end", last)
        .withColumn("_bucket", F.explode(F.sequence(F.floor(first / TICKETS), F.floor(last / TICKETS))))
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    )

    h = digest(seed, purpose, draw_key)
    # Two slices give a uniform whose precision is relative, down to 2^-104.
    fine = uniform_slice(h, 0) + uniform_slice(h, 1) / F.lit(float(2**52))
    passed = [(F.col("_u") >= bound).cast("int") for bound in classes["upper"][:-1]]
    while len(passed) > 1:  # added up in pairs, so that the expression stays shallow
        passed = [reduce(Column.__add__, passed[i : i + 2]) for i in range(0, len(passed), 2)]
    picked = draws.withColumn("_u", fine).withColumn("_nth", sum(passed, F.lit(1)))
    of_draw = {name: F.element_at(values, F.col("_nth")) for name, values in of_class.items()}
    offset = F.floor(uniform_slice(h, 2) * of_draw["tickets"].cast("double")).cast("long")
    picked = (
        picked.withColumn("_x", of_draw["start"] + F.least(offset, of_draw["tickets"] - 1))
        .withColumn("_bucket", F.floor(F.col("_x") / TICKETS))
        .withColumn("_class", of_draw["class"])
        .withColumn("_copy", F.floor(uniform_slice(h, 3) * of_draw["copies"]).cast("int"))
    )
    chosen = listed.drop(*[c for c in draws.columns if c in listed.columns])
    matched = picked.join(chosen, ["_class", "_bucket", "_copy"])
    return matched.where(F.col("_x").between(F.col("_start"), F.col("_end"))).select(
        *draws.columns, *[c for c in rows.columns if c not in draws.columns]
    )


def sample_group_member(
    rows: DataFrame,
    members: DataFrame,
    group: str,
    member_key: str,
    row_key: str,
    seed: int,
    purpose: str = "member",
) -> DataFrame:
    """Adds `member_key`: a uniformly chosen member of the row's group, NULL for an empty group.

    Members are numbered by one distributed position over (group, member), so
    a group holding a third of all members is still numbered by many tasks;
    a member's index in its group is its position minus the group's first.
    """
    positioned = with_position(
        members.select(group, member_key), [F.col(group).asc(), F.col(member_key).asc()], "_pos"
    )
    sizes = positioned.groupBy(group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    numbered = positioned.join(sizes.select(group, "_first"), group).select(
        group, member_key, (F.col("_pos") - F.col("_first") + 1).cast("int").alias("_idx")
    )
    sizes = sizes.select(group, "_size")
    chosen = (
        rows.join(sizes, group, "left")
        .withColumn(
            "_idx",
            (F.floor(uniform(seed, purpose, row_key) * F.col("_size").cast("double")) + 1).cast(
                "int"
            ),
        )
    )
    return chosen.join(numbered, [group, "_idx"], "left").drop("_idx", "_size")


def with_distinct_picks(
    df: DataFrame,
    size: Column,
    k: Column,
    seed: int,
    purpose: str,
    row_key: str,
    max_k: int,
    out: str = "picks",
) -> DataFrame:
    """Adds k distinct indexes in [0, size) per row (Floyd's algorithm) as an array.

    The array has `max_k` slots: the k picks first, then NULLs.

    For j from size - k to size - 1, draw t uniform in [0, j]; keep t unless it
    was already picked, else keep j. Every k-subset is equally likely. One
    digest gives nine draws of a row, and each step is its own column, so
    the plan stays small and, for small k, inside generated code.
    """
    df = (
        df.withColumn("_k", F.least(k, size).cast("long"))
        .withColumn("_size", size)
    )
    names: list[str] = []
    for i in range(max_k):
        block, place = divmod(i, DIGEST_SLICES)
        if place == 0:
            df = df.withColumn("_h", digest(seed, f"{purpose}/{block}" if block else purpose, row_key))
        j = (F.col("_size") - F.col("_k") + i).cast("long")
        draw = uniform_slice(F.col("_h"), place) * (j + 1).cast("double")
        df = df.withColumn("_t", F.when(F.lit(i) < F.col("_k"), F.floor(draw).cast("long")))
        chosen = F.col("_t")
        if names:
            # Plain comparisons with the earlier picks keep the generated code
            # small (an array per step would push the stage past the JVM's
            # method size limit and out of generated code).
            taken = F.lit(False)
            for n in names:
                taken = taken | (F.col(n) == F.col("_t"))
            chosen = F.when(taken, j).otherwise(F.col("_t"))
        name = f"_pick{i}"
        df = df.withColumn(name, chosen)
        names.append(name)
    # Steps past k are NULL and always trail the real picks; callers drop them
    # after exploding (a lambda filter here would run outside generated code).
    picks = F.array(*[F.col(n) for n in names])
    return df.withColumn(out, picks).drop(*names, "_t", "_k", "_size", "_h")


def sample_distinct_per_row(
    rows: DataFrame,
    pool: DataFrame,
    pool_key: str,
    k: Column | int,
    row_key: str,
    seed: int,
    purpose: str = "distinct",
    max_k: int | None = None,
) -> DataFrame:
    """For each row, k distinct pool rows: one output row per (row, pick), with `pick_no`.

    `k` is a number or a column; a column needs `max_k`, its largest value.

    The pool is numbered by a distributed position, each row draws its k
    indexes, and an equi-join on the index fetches the pool rows.
    """
    numbered = with_position(pool, [F.col(pool_key).asc()], "_pos")
    size = numbered.agg(F.count(F.lit(1))).first()[0]
    if isinstance(k, int):
        k_col, max_k = F.lit(k), k
    elif max_k is None:
        raise ValueError("a per-row k needs max_k, its largest possible value")
    else:
        k_col = k
    picked = with_distinct_picks(
        rows, F.lit(size).cast("long"), k_col.cast("long"), seed, purpose, row_key, max_k, "_picks"
    )
    # The pick array always has max_k slots. The outer form keeps Spark from
    # inferring a size filter that would inline the whole draw below the
    # explode and push the stage out of generated code.
    exploded = (
        picked.select(*rows.columns, F.posexplode_outer("_picks").alias("pick_no", "_pos"))
        .where(F.col("_pos").isNotNull())
        .withColumn("pick_no", F.col("pick_no") + 1)
    )
    pool_cols = [c for c in numbered.columns if c not in rows.columns or c == "_pos"]
    return exploded.join(numbered.select(*pool_cols), "_pos").drop("_pos")
