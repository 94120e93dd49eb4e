"""K-means over whole-number vectors with dictionaries of subvectors.

Vectors are dealt into chunks.  In each chunk every block of neighbouring dimensions is
dictionary-encoded once, without loss.  A round of clustering then computes each distinct
subvector's exact distance to the block of every centroid once, and a vector's distance is
the sum of its codes' entries.  Chunks bound a task's memory whatever the data look like.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ecopanel.llm.storage import written
from ecopanel.session import ship_package

# Largest size of a component, so that squared distances of 64 components fit into 63 bits.
LARGEST = 2**27


@dataclass
class Clustering:
    """``members``: id, cluster, distance (squared).  ``centroids``: one row of whole numbers
    per cluster.  ``inertia``: the distances summed over each cluster."""

    members: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector``, each component x as floor(scale * x) in double precision.

    Leaves out vectors that are null, have another number of components, or hold a null, a
    non-finite component or one that is beyond ``LARGEST`` after scaling.
    """
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    kept = table.filter((F.size(vector_column) == dimensions) & usable)
    return kept.select(F.col(id_column).alias("id"), scaled.alias("vector"))


def encoded_chunks(vectors: DataFrame, dimensions: int, block: int, chunk: int) -> DataFrame:
    """Chunks of at most ``chunk`` vectors: their ids, and per block of ``block`` dimensions the
    distinct subvectors and each vector's code."""
    id_type = to_arrow_type(vectors.schema["id"].dataType)

    def encoded(ids: list, matrix: np.ndarray) -> pa.RecordBatch:
        subvectors, codes = [], []
        for at in range(0, dimensions, block):
            part = np.ascontiguousarray(matrix[:, at : at + block])
            # Equal bytes are equal subvectors, and one field sorts faster than several.
            keys = part.view(np.dtype((np.void, part.itemsize * part.shape[1]))).ravel()
            _, first, code = np.unique(keys, return_index=True, return_inverse=True)
            subvectors.append(part[first].tobytes())
            codes.append(code.astype(np.int32).tobytes())
        binary = pa.list_(pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(id_type)), pa.array([subvectors], binary), pa.array([codes], binary)],
            ["ids", "subvectors", "codes"],
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        parts: list[np.ndarray] = []
        for batch in batches:
            for at in range(0, batch.num_rows, chunk):
                piece = batch.slice(at, chunk)
                if len(ids) + piece.num_rows > chunk:
                    yield encoded(ids, np.concatenate(parts))
                    ids, parts = [], []
                ids += piece["id"].to_pylist()
                parts.append(piece["vector"].flatten().to_numpy().reshape(-1, dimensions))
        if ids:
            yield encoded(ids, np.concatenate(parts))

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(encode, f"ids array<{kind}>, subvectors array<binary>, codes array<binary>")


def _nearest(row: dict, centroids: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector of a chunk."""
    total = np.zeros((len(row["ids"]), len(centroids)), np.int64)
    for k, (subvectors, codes) in enumerate(zip(row["subvectors"], row["codes"])):
        part = centroids[:, k * block : (k + 1) * block]
        distinct = np.frombuffer(subvectors, np.int64).reshape(-1, part.shape[1])
        partial = np.zeros((len(distinct), len(centroids)), np.int64)
        for d in range(part.shape[1]):
            partial += (distinct[:, d, None] - part[None, :, d]) ** 2
        total += partial[np.frombuffer(codes, np.int32)]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(chunks: DataFrame, centroids: np.ndarray, block: int) -> DataFrame:
    """Per cluster: its vectors' number and componentwise sums, summed in each task first."""
    k, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                cluster, _ = _nearest(row, centroids, block)
                found[:, 0] += np.bincount(cluster, minlength=k)
                for j, (subvectors, codes) in enumerate(zip(row["subvectors"], row["codes"])):
                    own = found[:, 1 + j * block : 1 + (j + 1) * block]
                    distinct = np.frombuffer(subvectors, np.int64).reshape(-1, own.shape[1])
                    # How often each cluster has each subvector; their products are exact.
                    pair = cluster * len(distinct) + np.frombuffer(codes, np.int32)
                    pairs, times = np.unique(pair, return_counts=True)
                    np.add.at(own, pairs // len(distinct), distinct[pairs % len(distinct)] * times[:, None])
        used = np.flatnonzero(found[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, found[used].T)], ["cluster", *names])

    names = [f"s{i}" for i in range(dimensions + 1)]
    sums = chunks.mapInArrow(run, "cluster long, " + ", ".join(f"{n} long" for n in names))
    return sums.groupBy("cluster").agg(*[F.sum(n).alias(n) for n in names])


def cluster_vectors(
    table: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimensions: int = 64,
    scale: int = 256,
    clusters: int = 40,
    rounds: int = 5,
    seed: int = 2,
    block: int = 2,
    chunk: int = 16_384,
) -> Clustering:
    """Group vectors around centroids by squared Euclidean distance, in whole numbers.

    ``whole_vectors`` says which vectors take part and how they are rounded.  The first
    centroids are the vectors with the smallest SHA-256 of ``seed:id``; a round gives every
    vector to its nearest centroid (ties to the smaller number) and moves each centroid to the
    floor of its vectors' mean, if it has any.  At last vectors are assigned once more.

    Repeated rows each count.  Rows without id take part, but seed a cluster only if too few
    others do.  With fewer vectors than ``clusters`` each is a centroid; an empty table gives no
    members and no centroids.  Results don't depend on how rows are dealt out.
    """
    spark = table.sparkSession
    ship_package(spark)
    vectors = whole_vectors(table, id_column, vector_column, dimensions, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    chunks = written(encoded_chunks(vectors, dimensions, block, chunk), "encoded-vectors")
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(first) else 0):
        moved = centroids.copy()
        for cluster, n, *sums in _sums(chunks, centroids, block).collect():
            moved[cluster] = np.array(sums) // n
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                one = batch.slice(at, 1)
                cluster, distance = _nearest(one.to_pylist()[0], centroids, block)
                yield pa.RecordBatch.from_arrays(
                    [one["ids"].flatten(), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    ["id", "cluster", "distance"],
                )

    kind = vectors.schema["id"].dataType.simpleString()
    members = written(chunks.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters")
    inertia = [0] * len(centroids)
    for cluster, distance in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect():
        inertia[cluster] = int(distance)
    return Clustering(members, centroids, inertia)


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components, written as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
