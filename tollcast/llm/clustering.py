"""Clustering vectors around centroids in exact integer arithmetic.

Vectors are stored once with their integer components, their leading
coordinates along the principal axes of the whole table, and the length of what
these leave out.  The projected squared distance plus the squared difference of
the left-out lengths is never above the true squared distance, so most centroids
are ruled out on a few numbers.  Those that might still be nearest are measured
in integers, which makes every assignment, sum and centroid exact and equal in
every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollcast.llm.common import put_column, stored
from tollcast.sources.tables import read_table

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
#: Components become whole multiples of 1 / SCALE, rounded down.
SCALE = 64
#: Larger components count as this, so that a squared distance always fits a long.
LARGEST = 1 << 27
#: Principal axes kept for ruling out centroids.
LEADING = 12
#: More than the rounding errors of a projected distance, as a share of the squared lengths involved.
SLACK = 1e-5

_RESULTS = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def integer_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and integer ``components`` of each ``vector`` with exactly ``dimensions`` finite components.

    Null vectors, other lengths and null, NaN or infinite components are left out.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * SCALE))).cast("int")
    fits = (F.size("vector") == dimensions) & F.forall("vector", sound)
    return vectors.where(fits).select("vec_id", F.transform("vector", whole).alias("components"))


def _rows(column: pa.Array, dtype: type) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _totals(df: DataFrame, shape: tuple[int, int], partial: Callable[[pa.RecordBatch], np.ndarray], dtype: type) -> np.ndarray:
    """``partial`` of every batch, added up: each task sums its own batches and Spark adds the tasks cell by cell.

    However many vectors there are, the result has one row for each cell of ``shape``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((partial(batch) for batch in batches if batch.num_rows), np.zeros(shape, dtype))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": cells, "value": total.flat[cells]})

    kind = "double" if dtype is float else "long"
    cells = df.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value")).collect()
    result = np.zeros(shape, dtype=object)
    for cell, value in cells:
        result.flat[cell] = value
    return result


class Axes(NamedTuple):
    """The middle of the vectors and their leading principal axes, as columns."""

    centre: np.ndarray
    leading: np.ndarray

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Leading coordinates of each vector, and last the length of all that they leave out."""
        away = vectors - self.centre
        rotated = away @ self.leading
        rest = np.sqrt(np.maximum((away**2).sum(1) - (rotated**2).sum(1), 0))
        return np.column_stack([rotated, rest])


def principal_axes(vectors: DataFrame, dimensions: int, leading: int = LEADING) -> Axes:
    """Principal axes of all rows of ``integer_vectors``."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = np.column_stack([np.ones(batch.num_rows), _rows(batch.column("components"), float)])
        return x.T @ x

    moments = _totals(vectors.select("components"), (dimensions + 1, dimensions + 1), products, float).astype(float)
    centre = moments[0, 1:] / moments[0, 0]
    _, axes = np.linalg.eigh(moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre))
    return Axes(centre, axes[:, ::-1][:, :leading])


def nearest(vectors: np.ndarray, rotated: np.ndarray, centroids: np.ndarray, axes: Axes) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it, exactly; of equally near ones the first."""
    targets = axes.rotate(centroids.astype(float))
    lengths = (rotated**2).sum(1)[:, None] + (targets**2).sum(1)
    bounds = lengths * (1 - SLACK) - 2 * rotated @ targets.T
    found = bounds.argmin(1)
    distance = ((vectors - centroids[found]) ** 2).sum(1)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, k] <= distance) & (found != k))
        exact = ((vectors[rows] - centroid) ** 2).sum(1)
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (k < found[rows]))
        found[rows[closer]], distance[rows[closer]] = k, exact[closer]
    return found, distance


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first; equal ids are told apart by their components."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.select(key.alias("key"), "components").orderBy("key", "components").limit(clusters).collect()
    return np.array([row.components for row in chosen], dtype=np.int64)


def clustered(
    df: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster of every usable vector: ``vec_id``, ``cluster``, ``distance`` and what holds for its cluster.

    ``distance`` is squared, ``cluster_inertia`` and ``inertia`` are its sums
    over the cluster and the table, and ``centroid_sha256`` is the digest of the
    centroid's comma-joined integers.  Null vectors, vectors of another length
    and those with a null, NaN or infinite component get no row.  Repeated rows
    count each time.  With fewer vectors than ``clusters`` each is a centroid,
    and clusters that lose all their vectors keep their centroid.  Only the two
    named columns are read, so others may have any name.
    """
    spark = df.sparkSession
    sound = integer_vectors(df.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector")), dimensions)
    centroids = _first_centroids(sound, clusters, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {df.schema[vec_id].dataType.simpleString()}, {_RESULTS}")
    axes = principal_axes(sound, dimensions)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = axes.rotate(_rows(batch.column("components"), float)) if batch.num_rows else []
            yield put_column(batch, "rotated", pa.array(list(rotated), pa.list_(pa.float32())))

    wide = sound.withColumn("rotated", F.lit(None).cast("array<float>"))
    vectors = stored(wide.mapInArrow(rotate, wide.schema), "cluster-vectors")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = _rows(batch.column("components"), np.int64)
        return whole, *nearest(whole, _rows(batch.column("rotated"), float), centroids, axes)

    for _ in range(rounds):

        def members(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            whole, found, _ = assigned(batch, centroids)
            sums = np.zeros((len(centroids), dimensions + 1), dtype=np.int64)
            np.add.at(sums, found, np.column_stack([np.ones(len(whole), dtype=np.int64), whole]))
            return sums

        sums = _totals(vectors, (len(centroids), dimensions + 1), members, np.int64)
        centroids = np.array([[t // n for t in total] if n else old for (n, *total), old in zip(sums, centroids)], dtype=np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found, distance = assigned(batch, centroids) if batch.num_rows else ([], [], [])
            yield pa.RecordBatch.from_pydict(
                {"vec_id": batch.column("vec_id"), "cluster": pa.array(found, pa.int32()), "distance": pa.array(distance, pa.int64())}
            )

    kinds = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    result = stored(vectors.mapInArrow(assign, kinds), "clusters")
    inertia = {k: int(total) for k, total in result.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    fits = lambda total: min(total, 2**63 - 1)
    facts = [(k, fits(total), fits(sum(inertia.values())), digests[k]) for k, total in inertia.items()]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", *table.columns[1:])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every stored embedding, with the spread and the centroid of its cluster."""
    return clustered(read_table(spark, folder, "embeddings"))
