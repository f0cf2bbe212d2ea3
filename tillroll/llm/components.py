"""Connected components of a link graph, inside a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import stored


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of a[i] and b[i] in place; `roots` stays flat, smallest index first."""
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while True:
            above = roots[roots]
            if (above == roots).all():
                break
            roots[:] = above


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a long, b long); root is the smallest node.

    Alternates two steps until the links are stars around their smallest node:
    each node ties its larger neighbours to the smallest one it knows, then its
    smaller neighbours likewise. No node's neighbours are gathered in one task:
    minima are partial aggregates, and the joins back can be split when skewed.
    """
    pairs = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(),
        "links",
    )
    state = _fingerprint(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        larger = (
            both.where("root > node").join(lowest, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        pairs = stored(
            smaller.where("node <> root").unionByName(lowest.withColumnRenamed("low", "root")).distinct(),
            "links",
        )
        before, state = state, _fingerprint(pairs)
        if state == before:
            return pairs.unionByName(pairs.select(F.col("root").alias("node"), "root").distinct())


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
