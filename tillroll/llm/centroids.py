"""k-means on integer vectors; the threshold algorithm finds each nearest centroid.

For every dimension the centroids are listed in order of their value there. A
search walks each list outward from the vector's own value, so that step t meets
the t-th closest centroid of every dimension. The squared gaps at the frontier
of all lists add up to the least distance a centroid not met yet can have; once
that sum exceeds the best exact distance, the search is over.

Vectors stay where they are: a round ships the few centroids to the tasks, and
each task returns one sum of its vectors per centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import stored

# Components are integers of 1/64. Larger ones than this count as this, so distances fit 64 bits.
SCALE = 64
MAX_COMPONENT = 1 << 27
# Vectors searched at once.
SEARCH_ROWS = 4096


def whole_components(column: pa.Array, width: int) -> np.ndarray:
    """floor(64 * x) of every component x, one row per vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.clip(np.floor(SCALE * values), -MAX_COMPONENT, MAX_COMPONENT).astype(np.int64)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and its squared distance."""
    count, width = centroids.shape
    lists = np.argsort(centroids, axis=0, kind="stable").T  # one list for each dimension
    ordered = np.take_along_axis(centroids.T, lists, axis=1)
    dimension = np.arange(width)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    winner = np.full(len(vectors), count)
    seen = np.zeros((len(vectors), count), bool)
    above = np.stack([np.searchsorted(ordered[d], vectors[:, d]) for d in dimension], axis=1)
    below = above - 1
    active = np.arange(len(vectors))
    for _ in range(count):
        # The closer end of each list moves one centroid outward.
        points, low, high = vectors[active], below[active], above[active]
        down = np.where(low >= 0, points - ordered[dimension, np.maximum(low, 0)], np.iinfo(np.int64).max)
        up = np.where(high < count, ordered[dimension, np.minimum(high, count - 1)] - points, np.iinfo(np.int64).max)
        lower = down <= up
        met = lists[dimension, np.where(lower, low, high)]
        frontier = (np.where(lower, down, up) ** 2).sum(axis=1)
        below[active], above[active] = low - lower, high + ~lower

        new = np.zeros((len(active), count), bool)
        np.put_along_axis(new, met, True, axis=1)
        new &= ~seen[active]
        seen[active] |= new
        row, centroid = np.nonzero(new)
        exact = ((points[row] - centroids[centroid]) ** 2).sum(axis=1)
        for number in range(count):  # ascending numbers, so that a tie keeps the smaller one
            some = centroid == number
            rows, distance = active[row[some]], exact[some]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < winner[rows]))
            best[rows[better]], winner[rows[better]] = distance[better], number
        active = active[frontier <= best[active]]
        if not len(active):
            break
    return winner, best


def _searched(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Slices of the batches with their vectors, nearest centroids and distances."""
    for batch in batches:
        for at in range(0, batch.num_rows, SEARCH_ROWS):
            part = batch.slice(at, SEARCH_ROWS)
            vectors = whole_components(part.column("embedding"), centroids.shape[1])
            yield part, vectors, *nearest_centroids(vectors, centroids)


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of every centroid's vectors; a centroid without any stays."""
    count, width = centroids.shape

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for _, vectors, cluster, _ in _searched(batches, centroids):
            np.add.at(sums, cluster, vectors)
            sizes += np.bincount(cluster, minlength=count)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(count, dtype=np.int32), "n": sizes, "sums": list(sums)})

    found = kept.select("embedding").mapInArrow(totals, "cluster int, n long, sums array<long>")
    exact = [F.sum(F.col("sums")[d].cast("decimal(38,0)")) for d in range(width)]
    moved = centroids.copy()
    for row in found.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("sums")).collect():
        if row.n:
            moved[row.cluster] = [int(total) // row.n for total in row.sums]
    return moved


def _usable(width: int) -> Column:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size("embedding") == width) & finite, F.lit(False))


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    `vectors` has vec_id and embedding. Only embeddings of exactly `width` components,
    none of them null or non-finite, take part; other rows are left out. Components
    count in whole 64ths, rounded down. The first centroids are the vectors whose
    ids hash lowest (rows without an id come last); each round assigns all vectors and
    moves the centroids to the floored means. `distance` is squared. The inertias
    sum it over the cluster and over all vectors, null if that exceeds 64 bits.
    `centroid_sha256` digests the centroid's components, joined by commas.

    Equal distances go to the smaller cluster number. Repeated rows each count.
    With fewer vectors than `clusters`, each starts one. An empty table gives no
    rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = vectors.select("vec_id", "embedding").where(_usable(width))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    starts = kept.orderBy(order.asc_nulls_last(), F.col("embedding")).limit(clusters).select("embedding").toArrow()
    schema = "vec_id long, cluster int, distance long"
    if not starts.num_rows:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = whole_components(starts.column("embedding").combine_chunks(), width)
    for _ in range(rounds):
        centroids = _moved(kept, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in _searched(batches, centroids):
            columns = [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = stored(kept.mapInArrow(assign, schema), "clusters")
    inertias = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in inertias.values() else sum(inertias.values())
    total = total if total is None or total < 1 << 63 else None
    about = [
        (number, inertia, total, hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
        for number, inertia in inertias.items()
    ]
    names = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster, so the broadcast is bounded.
    return assigned.join(F.broadcast(names), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
