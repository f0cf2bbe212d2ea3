"""Near-duplicate embeddings: cosine links within a label, and their groups.

Spherical k-means, fitted on a bounded sample, cuts the sphere into cells. Every
vector belongs to the cell of its nearest centre and also visits each cell that a
near neighbour of it could belong to: y lies in cell j and within angle t of x
only if  x.c_i - x.c_j <= tan(t) * |(c_j - c_i) at right angles to x|.  So no link is
lost at a border. Within a cell, blocks of members meet blocks of members and
visitors in one matrix product each; a crowded cell is many such tasks.

Equal vectors are compared once and counted, so a vector with very many copies
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components, merge_roots
from tillroll.llm.texts import stored

# Vectors that k-means is fitted on, and the most centres it makes.
SAMPLE_ROWS = 10_000
MAX_CENTRES = 256
# Vectors of one label that a cell should hold, and rows of a block.
CELL_ROWS = 8_192
BLOCK_ROWS = 4_096


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """`k` unit centres for unit vectors, nearest by cosine."""
    rng = np.random.default_rng(7)
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one for each row of a list column."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # keeps squares in range
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def visited_cells(vectors: np.ndarray, centres: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and which cells its near neighbours can belong to."""
    cosines = vectors @ centres.T
    home = np.argmax(cosines, axis=1)
    gap = cosines[np.arange(len(vectors)), home][:, None] - cosines
    apart = (2 - 2 * centres @ centres.T)[home]  # squared distances between centres
    reach = np.sqrt(1 - min_cosine**2) / min_cosine * np.sqrt(np.maximum(apart - gap**2, 0))
    return home, gap <= reach + 1e-9


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    `vectors` has vec_id, embedding and label. Vectors link when their labels are
    equal and their cosine is at least `min_cosine` (0 to 1, both excluded).
    n_links counts the other rows linked directly; component_id is the smallest
    vec_id that links reach, the row's own included; kept marks the row that names
    its group. Rows with a null label, or an embedding that is null, empty,
    zero or has null or non-finite components, link with nothing, nor do vectors
    of different length. Repeated rows are linked copies. An empty table gives no
    rows; other columns are ignored.
    """
    usable = F.coalesce(
        F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
        F.lit(False),
    )
    rows = vectors.select(
        "vec_id", "label", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("vector")
    )
    distinct = stored(
        rows.where("vector is not null").groupBy("vector", "label", F.size("embedding").alias("width"))
        .agg(F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "vectors",
    )
    links, counts = [], []
    # One k-means for each vector length; a table normally has one.
    for width in [r["width"] for r in distinct.select("width").distinct().collect()]:
        found = stored(_links(distinct.where(F.col("width") == width), min_cosine), "vector-links")
        links.append(found.where("other is not null").select(F.col("vector").alias("a"), F.col("other").alias("b")))
        counts.append(found.where("links > 0").select("vector", "links"))
    if not links:
        return rows.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    for more in links[1:]:
        links[0] = links[0].unionByName(more)
    for more in counts[1:]:
        counts[0] = counts[0].unionByName(more)
    linked = counts[0].groupBy("vector").agg(F.sum("links").alias("links"))
    roots = connected_components(links[0]).withColumnRenamed("node", "vector")
    known = distinct.join(roots, "vector", "left").join(linked, "vector", "left").select(
        "vector", "first_id", F.coalesce("root", "vector").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    names = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = known.join(names, "root").select("vector", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "vector").join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """Rows (vector, other, links): spanning links, and counts of linked rows."""
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = distinct.orderBy("vector").limit(SAMPLE_ROWS).select("embedding").toArrow()
    points = _matrix(sample.column("embedding").combine_chunks())
    centres = spherical_kmeans(points, min(-(-largest // CELL_ROWS), MAX_CENTRES, len(points)))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, visits = visited_cells(_matrix(batch.column("embedding")), centres, min_cosine)
                row, cell = np.nonzero(visits)
                copies = batch.select(["vector", "label", "embedding", "copies"]).take(pa.array(row))
                columns = [*copies.columns, pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)]
                yield pa.RecordBatch.from_arrays(columns, [*copies.schema.names, "cell", "home"])

    kinds = {c: distinct.schema[c].dataType.simpleString() for c in ("label", "embedding")}
    columns = f"vector long, label {kinds['label']}, embedding {kinds['embedding']}, copies long"
    placed = distinct.mapInArrow(assign, f"{columns}, cell int, home boolean")
    placed = stored(placed, "cells")
    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    # Task (a, b) of a cell compares the members of block a with all of block b.
    block = F.pmod(F.xxhash64("vector", F.lit("block")), F.col("blocks"))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    as_member = F.when(F.col("home"), F.transform(all_blocks, lambda b: F.struct(F.col("block").alias("a"), b.alias("b"))))
    as_other = F.transform(all_blocks, lambda a: F.struct(a.alias("a"), F.col("block").alias("b")))
    none = F.array().cast("array<struct<a:bigint,b:bigint>>")
    tasks = (
        placed.join(sizes, ["label", "cell"]).withColumn("block", block)
        .select("*", F.explode(F.array_union(F.coalesce(as_member, none), as_other)).alias("task"))
        .select(
            "vector", "embedding", "copies", "label", "cell", "task.a", "task.b",
            (F.col("home") & (F.col("block") == F.col("task.a"))).alias("member"),
            (F.col("block") == F.col("task.b")).alias("other"),
        )
    )

    def compare(table: pa.Table) -> pa.Table:
        keys, copies = table.column("vector").to_numpy(), table.column("copies").to_numpy()
        units = _matrix(table.column("embedding").combine_chunks())
        members, others = (np.flatnonzero(table.column(c).to_numpy()) for c in ("member", "other"))
        roots, links = np.arange(len(keys)), np.zeros(len(keys), np.int64)
        for at in range(0, len(members), 256):
            some = members[at : at + 256]
            a, b = np.nonzero(units[some] @ units[others].T >= min_cosine)
            a, b = some[a], others[b]
            a, b = a[a != b], b[a != b]
            links += np.bincount(a, copies[b], len(keys)).astype(np.int64)
            merge_roots(roots, a, b)
        told = np.flatnonzero((links > 0) | (roots != np.arange(len(roots))))
        tied = pa.array(keys[roots[told]], mask=roots[told] == told)
        return pa.table({"vector": keys[told], "other": tied, "links": links[told]})

    return tasks.groupBy("label", "cell", "a", "b").applyInArrow(compare, "vector long, other long, links long")
