"""Clusters of vectors around centroids, with distances looked up in subvector dictionaries.

Vectors are stored once in chunks.  Within a chunk, each block of neighbouring
dimensions is replaced by a code for its distinct subvectors; nothing is lost.
A round measures every distinct subvector against all centroids once and adds
up the parts that a vector's codes name.  All arithmetic is on whole numbers,
so the result does not depend on how rows are spread over tasks.

Defined results: rows without an id take part, named null; repeated rows count
each; equal distances go to the centroid with the smaller number; a cluster
that loses all vectors keeps its centroid; with fewer vectors than centroids
asked for, each vector starts one; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplymart.llm.storage import stored
from supplymart.llm.vectors import is_complete, matrix_of, whole_vector

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
DIMENSIONS = 64
BLOCK_DIMENSIONS = 2
CHUNK_ROWS = 1 << 16  # vectors that share dictionaries
ROWS_AT_ONCE = 1 << 12  # whose distances are added up together


def encode(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes ``(block, row)`` and each block's distinct subvectors."""
    codes, dictionaries = [], []
    for at in range(0, vectors.shape[1], BLOCK_DIMENSIONS):
        part = np.ascontiguousarray(vectors[:, at : at + BLOCK_DIMENSIONS])
        whole = part.view([("", part.dtype)] * part.shape[1]).ravel()
        distinct, code = np.unique(whole, return_inverse=True)
        dictionaries.append(distinct.view(part.dtype).reshape(-1, part.shape[1]))
        codes.append(code.astype(np.int32))
    return np.array(codes, dtype=np.int32).reshape(len(codes), len(vectors)), dictionaries


def nearest(codes: np.ndarray, dictionaries: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid and its squared distance."""
    tables = []
    for i, distinct in enumerate(dictionaries):
        centres = centroids[:, i * BLOCK_DIMENSIONS : i * BLOCK_DIMENSIONS + distinct.shape[1]]
        tables.append(sum(np.square(distinct[:, d, None].astype(np.int64) - centres[:, d]) for d in range(distinct.shape[1])))
    if sum(int(table.max(initial=0)) for table in tables) < 1 << 31:
        tables = [table.astype(np.int32) for table in tables]
    n = codes.shape[1]
    cluster, distance = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for at in range(0, n, ROWS_AT_ONCE):
        total = 0
        for code, table in zip(codes[:, at : at + ROWS_AT_ONCE], tables):
            total = total + table[code]
        cluster[at : at + len(total)] = total.argmin(axis=1)
        distance[at : at + len(total)] = total.min(axis=1)
    return cluster, distance


def _encoded(vectors: DataFrame) -> DataFrame:
    """One row for each chunk: ids, codes and the blocks' dictionaries one after another."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        n_waiting = 0

        def chunk() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting)
            codes, dictionaries = encode(matrix_of(rows["vector"]).astype(np.int32))
            values = [
                rows["id"].to_pylist(), codes.tobytes(), [len(d) for d in dictionaries],
                b"".join(d.tobytes() for d in dictionaries), sum(d.shape[1] for d in dictionaries),
            ]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.int32()))],
                names=["ids", "codes", "sizes", "subvectors", "width"],
            )

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                n_waiting += batch.num_rows
            if n_waiting >= CHUNK_ROWS:
                yield chunk()
                waiting, n_waiting = [], 0
        if waiting:
            yield chunk()

    return vectors.select("id", "vector").mapInArrow(packed, "ids array<long>, codes binary, sizes array<int>, subvectors binary, width int")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for i in range(batch.num_rows):
            sizes, width = batch["sizes"][i].as_py(), batch["width"][i].as_py()
            flat, dictionaries, at = np.frombuffer(batch["subvectors"][i].as_py(), np.int32), [], 0
            for block, size in enumerate(sizes):
                dims = min(BLOCK_DIMENSIONS, width - block * BLOCK_DIMENSIONS)
                dictionaries.append(flat[at : at + size * dims].reshape(size, dims))
                at += size * dims
            yield batch["ids"][i].values, np.frombuffer(batch["codes"][i].as_py(), np.int32).reshape(len(sizes), -1), dictionaries


def _cluster_sums(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(cluster, dimension, total, n)``: component sums and sizes of the clusters, taken from counts of codes."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        totals, sizes = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for _, codes, dictionaries in _chunks(batches):
            cluster, _ = nearest(codes, dictionaries, centroids)
            sizes += np.bincount(cluster, minlength=k)
            for block, (code, distinct) in enumerate(zip(codes, dictionaries)):
                counts = np.bincount(cluster.astype(np.int64) * len(distinct) + code, minlength=k * len(distinct)).reshape(k, -1)
                at = block * BLOCK_DIMENSIONS
                totals[:, at : at + distinct.shape[1]] += counts @ distinct.astype(np.int64)
        cluster, dimension = np.indices(totals.shape, dtype=np.int32).reshape(2, -1)
        columns = [cluster, dimension, totals.ravel(), np.repeat(sizes, width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "dimension", "total", "n"])

    sums = chunks.mapInArrow(summed, "cluster int, dimension int, total long, n long")
    # Decimal sums cannot overflow, however many vectors there are.
    exact = lambda name: F.sum(F.col(name).cast("decimal(20,0)")).alias(name)
    return sums.groupBy("cluster", "dimension").agg(exact("total"), exact("n"))


def first_centroids(vectors: DataFrame, n_clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests under ``seed``, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return matrix_of(vectors.where("id is not null").orderBy(digest, "vector").limit(n_clusters).select("vector").toArrow()["vector"])


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``(id, cluster, distance)`` of each vector after ``rounds`` rounds, and the final centroids.

    ``vectors`` has columns ``id`` and ``vector``, whole numbers of the centroids' width.
    """
    chunks = stored(_encoded(vectors), "vector_chunks")
    for _ in range(rounds):
        centroids = centroids.copy()
        for row in _cluster_sums(chunks, centroids).where("n > 0").collect():  # at most one row for each centroid and dimension
            centroids[row.cluster, row.dimension] = int(row.total) // int(row.n)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, codes, dictionaries in _chunks(batches):
            columns = [ids, *map(pa.array, nearest(codes, dictionaries, centroids))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    return chunks.mapInArrow(assigned, "id long, cluster int, distance long"), centroids


def with_inertia(spark: SparkSession, clusters: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds the summed distances of each cluster and of all, and a digest of the centroid."""
    clusters = stored(clusters, "vector_clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = {r.cluster: r.inertia for r in clusters.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in digests]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clusters.join(F.broadcast(known), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_centroid_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every complete vector of 64 components."""
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(is_complete("embedding") & (F.size("embedding") == DIMENSIONS))
    vectors = table.select(F.col("vec_id").alias("id"), whole_vector("embedding", SCALE).alias("vector"))
    clusters = cluster_vectors(vectors, first_centroids(vectors, CLUSTERS, seed=2))
    return with_inertia(spark, *clusters).withColumnRenamed("id", "vec_id")
