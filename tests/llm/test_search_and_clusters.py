"""Term search and centroid clusters against brute force; texts and vectors are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import centroids, lexical_search


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _ranked(docs, items, limit):
    """Each item's best documents, by scoring every document for every item."""
    held = [Counter(_terms(text)) for _, text in docs]
    n, total = sum(bool(c) for c in held), sum(map(Counter.total, held))
    df = Counter(t for c in held for t in c)
    out = []
    for item_id, text in set(items):
        scored = []
        for (doc_id, _), counts in zip(docs, held, strict=True):
            m = 100 - 75 + 75 * counts.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in _terms(text) if counts[t]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("small_sets", [True, False])
def test_search_equals_scoring_every_document(spark, monkeypatch, small_sets):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 7)
    monkeypatch.setattr(lexical_search, "TEAM_ITEMS", 4)
    monkeypatch.setattr(lexical_search, "OWNER_SHARES", (0.02, 0.1, 0.4))
    if not small_sets:
        monkeypatch.setattr(lexical_search, "MAX_TERM_BYTES", 0)
    rng = random.Random(4)
    words = ["the", "The", "ÉTÉ", "été", "x1", "don't", "日本"] + [f"w{i}" for i in range(60)]

    def text(n):
        return " ".join(words[min(int(rng.expovariate(0.1)), len(words) - 1)] for _ in range(n))

    docs = [(i, text(rng.randint(0, 60))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, " .,- "), (None, "w50 w51"), (3, docs[3][1]), (3, "w59"), (503, "w3 " * 20000)]
    items = [(i, text(rng.randint(1, 12))) for i in range(15)]
    items += [(20, None), (21, "nowhere"), (22, "the the the"), (22, "w59"), (22, "w59"), (None, "w50")]
    doc_table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item long")
    item_table = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, block long")
    found = lexical_search.search(doc_table, item_table, limit=5)
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, items, 5)
    assert lexical_search.search(doc_table.limit(0), item_table).count() == 0
    assert lexical_search.search(doc_table, item_table.limit(0)).count() == 0


def _assigned(points, centres):
    distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def test_nearest_centroids_equal_all_distances_ties_included():
    rng = np.random.default_rng(2)
    for width, count in ((1, 1), (3, 5), (8, 16), (64, 16)):
        points, centres = rng.integers(-6, 7, (500, width)), rng.integers(-6, 7, (count, width))
        for found, want in zip(centroids.nearest_centroids(points, centres), _assigned(points, centres), strict=True):
            assert (found == want).all()


def test_clusters_equal_plain_k_means(spark):
    rng = np.random.default_rng(5)
    seeds = rng.normal(size=(6, 8))
    rows = [(i, (seeds[i % 6] + rng.normal(scale=0.3, size=8)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(100)] + [rows[5]]
    odd = [(900, None), (901, [1.0] * 7), (902, [None] * 8), (903, [float("nan")] * 8), (904, [float("inf")] * 8)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    points = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centres = points[order[:5]].copy()
    for _ in range(3):
        cluster, _ = _assigned(points, centres)
        for c in set(cluster.tolist()):
            centres[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    cluster, distance = _assigned(points, centres)
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    want = [
        (rows[i][0], c, d, distance[cluster == c].sum(), distance.sum(), digest[c])
        for i, (c, d) in enumerate(zip(cluster.tolist(), distance.tolist(), strict=True))
    ]
    assert sorted(map(tuple, centroids.clustered(table, clusters=5, width=8).collect())) == sorted(want)


def test_clusters_of_few_huge_and_no_vectors(spark):
    rows = [(1, [1e300, -1e300]), (None, [0.0, 0.0]), (None, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = centroids.clustered(table, clusters=9, width=2).collect()
    assert [(r.vec_id, r.distance) for r in sorted(found, key=lambda r: r.vec_id or 0)] == [(None, 0), (None, 0), (1, 0)]
    assert centroids.clustered(table.limit(0)).count() == 0
