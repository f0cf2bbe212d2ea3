"""SimHash and embedding groups against brute force over all pairs."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import simhash, vectors
from tillroll.llm.components import connected_components


def _groups(n, near):
    """Smallest index reachable from each of n items."""
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *(root[j] for j in range(n) if near(i, j))]) for i in range(n)]
        if new == root:
            return root
        root = new
    return root


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7_000, 6_000), (5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}, 6000: 6000, 7000: 6000}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = b"a b c d e f a b c d".split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(7)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 7)
    assert simhash.fingerprint(b"A b\tC d  e f a\nb c D") == want
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"one two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_near_links_connect_exactly_the_near_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)  # makes keys crowded
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 12)
    bits = sorted({int(s) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 7))) for s in seeds for _ in range(20)})
    links = simhash.near_links(spark.createDataFrame([(b,) for b in bits], "bits long"), 4)
    found = {r.node: r.root for r in connected_components(links).collect()}
    want = _groups(len(bits), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4)
    assert [found.get(b, b) for b in bits] == [bits[r] for r in want]


def test_groups_of_odd_documents(odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    groups = {r.doc_id: r.component_id for r in rows}
    assert [groups[i] for i in range(1, 8)] == [1, 1, 1, 4, 5, 5, 7]
    assert {r.fingerprint for r in rows if r.component_id == 1} == {"0" * 16}
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 7]
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_unrelated_texts_of_one_id_are_all_kept(documents):
    first, second = "a quick brown fox jumps over it", "nothing here is like the other text"
    docs = documents([first, second, first]).unionByName(documents([second, "a third text of its own", first, first]).withColumn("doc_id", F.lit(1).cast("long")))
    kept = sorted((r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == [(1, first), (1, "a third text of its own"), (1, second)]


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 20)  # several cells, several blocks
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 8))
    rows = [(i, (base[i % 30] + rng.normal(scale=0.12, size=8)).tolist(), int(i % 30 % 2)) for i in range(150)]
    rows += [(150 + i, rows[0][1], 0) for i in range(5)]  # equal vectors
    rows += [(200, None, 0), (201, [0.0] * 8, 0), (202, [None] + [1.0] * 7, 0), (203, [float("nan")] * 8, 0), (204, rows[0][1], None), (205, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = [r[2] is not None and r[1] is not None and None not in r[1] and bool(np.isfinite(r[1]).all()) and any(r[1]) for r in rows]

    def near(i, j):
        if i == j or not (usable[i] and usable[j]) or rows[i][2] != rows[j][2] or len(rows[i][1]) != len(rows[j][1]):
            return False
        a, b = np.array(rows[i][1]), np.array(rows[j][1])
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93

    groups = _groups(len(rows), near)
    want = [(rows[i][0], sum(near(i, j) for j in range(len(rows))), rows[g][0], i == g) for i, g in enumerate(groups)]
    assert sorted(map(tuple, vectors.near_vectors(table).collect())) == sorted(want)
    assert vectors.near_vectors(table.limit(0)).count() == 0
