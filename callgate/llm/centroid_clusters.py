"""Clustering of vectors around centroids, with a vector-approximation file.

Beside the vectors stands a file of approximations: each component is reduced to the
few-bit number of the cell it lies in. For a set of centroids, lookup tables give the
least and greatest distance that a cell adds, so the approximation alone bounds the
distance to every centroid. Only where these intervals overlap, or where a vector
changes its cluster and so moves the centroids' sums, is the full vector fetched.

Distances are counted from the centroids' own middle: subtracting what all centroids
have in common leaves the order as it is and makes the intervals much narrower. All
arithmetic is on whole numbers, so results do not depend on order or partitions.

Rules: components are floor(SCALE * x). Vectors of other lengths, with a NULL or
non-finite component, or with one beyond LIMIT (whose squared distance may not fit a
long) are left out; so are NULL vectors. Ties go to the smaller cluster number. Rows
that repeat an id are vectors of their own. With fewer vectors than clusters there
are as many clusters as vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgate.llm.documents import read_table
from callgate.session import materialize

SCALE = 64
LIMIT = 1 << 27
BITS = 5  # of a cell number
CLUSTERS = 16
ROUNDS = 3


@dataclass
class Cells:
    """Each dimension's cells: ``lowest`` and ``highest`` whole number (dims, cells)."""

    lowest: np.ndarray
    highest: np.ndarray

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        """The packed cell numbers of vectors (n, dims)."""
        cells = np.stack([np.searchsorted(low[1:], x, side="right") for low, x in zip(self.lowest, vectors.T)], axis=1)
        bits = (cells[:, :, None] >> np.arange(BITS)) & 1
        return np.packbits(bits.reshape(len(vectors), -1).astype(np.uint8), axis=1)

    def candidates(self, packed: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Which centroids (n, clusters) may be the nearest, by the approximations."""
        dims = len(self.lowest)
        bits = np.unpackbits(packed, axis=1, count=dims * BITS).reshape(len(packed), dims, BITS)
        cells = (bits.astype(np.int64) << np.arange(BITS)).sum(axis=2)
        middle = centroids.sum(axis=0) // len(centroids)
        least = np.zeros((len(packed), len(centroids)), np.int64)
        greatest = least.copy()
        for d in range(dims):
            # (x - c)^2 - (x - m)^2 is linear in x: its extremes are at the cell's ends.
            ends = [(middle[d] - centroids[:, d]) * (2 * x[d][:, None] - centroids[:, d] - middle[d]) for x in (self.lowest, self.highest)]
            least += np.minimum(*ends)[cells[:, d]]
            greatest += np.maximum(*ends)[cells[:, d]]
        return least <= greatest.min(axis=1, keepdims=True)


def nearest(vectors: np.ndarray, candidates: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, squared distance) by the full vectors, among the candidates."""
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int64)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(candidates[:, k])
        distance = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], k
    return cluster, best


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """(vec_id, values) of the usable vectors, in whole numbers."""
    usable = (F.size("embedding") == dims) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < LIMIT))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.filter(usable).select("vec_id", values.alias("values"))


def cells_of(vectors: DataFrame, dims: int) -> Cells:
    """Cells that hold about equally many components each, by dimension."""
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    at = [F.element_at("values", d + 1) for d in range(dims)]
    found = vectors.agg(*[F.struct(F.min(x), F.percentile_approx(x, shares, 1_000), F.max(x)) for x in at]).first()
    # A cell begins at each share's value; equal ones leave cells without members.
    lowest = np.array([[low, *cuts] for low, cuts, _ in found], np.int64)
    highest = np.array([[*(c - 1 for c in cuts), high] for _, cuts, high in found], np.int64)
    return Cells(lowest, np.maximum(lowest, highest))


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """Vectors that start as centroids: those whose ids have the smallest hashes."""
    place = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chosen = vectors.select(place.alias("place"), "values").orderBy("place", "values").limit(clusters).collect()
    return np.array([row["values"] for row in chosen], np.int64)


def _filed(cells: Cells):
    """Number the vectors' rows and approximate them."""

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("values").flatten().to_numpy().reshape(batch.num_rows, -1)
                columns = [batch.column("row"), batch.column("vec_id"), _binary(values.astype("<i4")), _binary(cells.approximate(values))]
                yield pa.record_batch(columns, ["row", "vec_id", "vector", "cells"])

    return approximate


def _bounded(cells: Cells, centroids: np.ndarray):
    """The cluster of each approximation, or -1 where intervals overlap."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = _matrix(batch.column("cells"), "u1", -(-len(cells.lowest) * BITS // 8))
                possible = cells.candidates(packed, centroids)
                cluster = np.where(possible.sum(axis=1) == 1, possible.argmax(axis=1), -1)
                yield pa.record_batch([*(batch.column(c) for c in ("row", "cells", "before")), pa.array(cluster, pa.int32())], ["row", "cells", "before", "cluster"])

    return bound


def _settled(cells: Cells, centroids: np.ndarray, names: list[str]):
    """The cluster and distance of full vectors, beside the columns ``names``."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                dims = len(cells.lowest)
                possible = cells.candidates(_matrix(batch.column("cells"), "u1", -(-dims * BITS // 8)), centroids)
                cluster, distance = nearest(_matrix(batch.column("vector"), "<i4", dims).astype(np.int64), possible, centroids)
                columns = [*map(batch.column, names), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.record_batch(columns, [*names, "cluster", "distance"])

    return settle


def _sums(dims: int):
    """Partial sums of the vectors that enter a cluster, less those that leave it.
    Component -1 is their number."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), "<i4", dims).astype(np.int64)
            vectors = np.column_stack([np.ones(len(vectors), np.int64), vectors])
            rows = []
            for column, sign in (("cluster", 1), ("before", -1)):
                of = batch.column(column).to_numpy()
                for k in np.unique(of[of >= 0]).tolist():
                    rows += [(k, d - 1, sign * total) for d, total in enumerate(vectors[of == k].sum(axis=0).tolist())]
            columns = zip(*rows) if rows else [()] * 3
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64()))], ["cluster", "component", "total"])

    return add


def clustered(vectors: DataFrame, dims: int, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of the usable vectors, and the final centroids."""
    whole = materialize(whole_vectors(vectors, dims))
    centroids = first_centroids(whole, clusters)
    ids = whole.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    cells = cells_of(whole, dims)
    numbered = whole.withColumn("row", F.monotonically_increasing_id())
    filed = materialize(numbered.mapInArrow(_filed(cells), f"row long, vec_id {ids}, vector binary, cells binary"))

    totals = np.zeros((len(centroids), dims + 1), np.int64)
    known = filed.select("row", "cells", F.lit(-1).alias("before"))
    for number in range(rounds):
        kept = None
        if number == 0:  # every vector enters a cluster
            fetched = filed.withColumn("before", F.lit(-1))
        else:
            bounded = materialize(known.mapInArrow(_bounded(cells, centroids), "row long, cells binary, before int, cluster int"))
            kept = bounded.filter("cluster = before").select("row", "cells", "cluster")
            fetched = bounded.filter("cluster != before").select("row", "before").join(filed, "row")
        names = ["row", "cells", "before", "vector"]
        settled = fetched.select(*names).mapInArrow(
            _settled(cells, centroids, names), "row long, cells binary, before int, vector binary, cluster int, distance long"
        )
        # Only vectors that change their cluster are needed once more, for the sums.
        moved = F.when(F.col("cluster") != F.col("before"), F.col("vector")).alias("vector")
        settled = materialize(settled.select("row", "cells", "before", "cluster", moved))
        changes = settled.filter("vector is not null").select("before", "cluster", "vector")
        changes = changes.mapInArrow(_sums(dims), "cluster int, component int, total long").groupBy("cluster", "component").agg(F.sum("total").alias("total"))
        for k, component, total in changes.collect():
            totals[k, component + 1] += total
        filled = totals[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = totals[filled, 1:] // totals[filled, :1]
        known = settled.select("row", "cells", F.col("cluster").alias("before"))
        if kept is not None:
            known = known.unionByName(kept.withColumnRenamed("cluster", "before"))
    found = filed.select("vec_id", "cells", "vector").mapInArrow(_settled(cells, centroids, ["vec_id"]), f"vec_id {ids}, cluster int, distance long")
    return found, centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each 64-component vector of ``embeddings``, with its squared
    distance, the sums of these, and a digest of the cluster's centroid."""
    found, centroids = clustered(read_table(spark, tables_dir, "embeddings"), dims=64)
    found = materialize(found)
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    sums = found.groupBy(F.col("cluster").alias("of")).agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.join(spark.createDataFrame(digests, "number int, centroid_sha256 string"), F.col("of") == F.col("number"))
    inertia = found.agg(F.sum("distance")).first()[0]
    return found.join(F.broadcast(sums), F.col("cluster") == F.col("of")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), "centroid_sha256"
    )
