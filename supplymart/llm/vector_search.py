"""Exact search for the vectors with the highest inner products, over a pivot-distance index.

The index keys each vector by its nearest pivot and the distance to it, and
sorts by that key, so neighbouring rows form annuli around a pivot.  A query
first looks at the rows around its own key, which gives it a score to beat.
All annuli are then scanned, nearest first within each batch, and an annulus is
left out for every query that cannot find a better score there: by the triangle
inequality its vectors are at least ``|d(query, pivot) - radius|`` away.

Pivots are a bounded sample and only steer the search; results are exact.
Defined results: vectors that are null or hold null or non-finite components
take no part, nor do rows without an id; an id on several rows is asked once,
with the smallest of its vectors, and never finds itself; missing components of
shorter vectors count as zero; equal scores go to the smaller id; empty tables
give no rows.  Only the id and vector columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplymart.llm.storage import stored
from supplymart.llm.vectors import is_complete, matrix_of, whole_vector

BEST = 20
SCALE = 64
PIVOTS = 128  # sampled vectors around which the index is laid
ANNULUS_ROWS = 2048
QUERIES_AT_ONCE = 32_768  # broadcast together: 8 MB at 64 dimensions
QUERIES_PER_BLOCK = 512  # scored together against an annulus
NONE_YET = -(1 << 62)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices, in the fastest type that holds them."""
    width = min(a.shape[1], b.shape[1])
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return (a[:, :width].astype(kind) @ b[:, :width].astype(kind).T).astype(np.int64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.square(a.astype(float)).sum(axis=1)[:, None] + np.square(b.astype(float)).sum(axis=1)
    return np.sqrt(np.maximum(squares - 2.0 * products(a, b), 0))


def top_of_rows(scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (row, column) of scores of at least ``least``; of more than ``k`` in a row, the first of the highest."""
    good = scores >= least[:, None]
    crowded = np.flatnonzero(good.sum(axis=1) > k)
    if len(crowded):
        n = scores.shape[1]
        # Distinct keys: equal scores rank by column.
        keys = scores[crowded] * n + np.arange(n - 1, -1, -1)
        good[crowded] = keys >= np.partition(keys, n - k, axis=1)[:, n - k, None]
    return np.nonzero(good)


def first_of_each(query: np.ndarray, score: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best entries of each query, by query."""
    order = np.lexsort((found, -score, query))
    starts = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - starts < k]


def _with_keys(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds each vector's nearest pivot and the distance to it."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = distances(matrix_of(batch["vector"]), pivots)
                pivot = away.argmin(axis=1)
                keys = [pa.array(pivot.astype(np.int32)), pa.array(away[np.arange(len(pivot)), pivot])]
                yield pa.RecordBatch.from_arrays([*batch.columns, *keys], names=[*batch.schema.names, "pivot", "radius"])

    return vectors.mapInArrow(keyed, "id long, vector array<int>, asked boolean, pivot int, radius double")


def _scores_to_beat(index: DataFrame, k: int) -> DataFrame:
    """``(id, vector, least)`` of each query: its k-th best score among the rows around its own key."""

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch["asked"].to_numpy(zero_copy_only=False)
            queries = batch.filter(pa.array(asked))
            if not queries.num_rows:
                continue
            ids, matrix = batch["id"].to_numpy(), matrix_of(batch["vector"])
            least = np.full(queries.num_rows, NONE_YET)
            places = np.flatnonzero(asked)
            if len(ids) - len(places) > k:
                for at in range(0, len(places), QUERIES_PER_BLOCK):
                    part = places[at : at + QUERIES_PER_BLOCK]
                    scores = products(matrix[part], matrix[~asked])
                    scores[ids[part][:, None] == ids[~asked]] = NONE_YET
                    least[at : at + len(part)] = np.partition(scores, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([queries["id"], queries["vector"], pa.array(least)], names=["id", "vector", "least"])

    return index.mapInArrow(look_around, "id long, vector array<int>, least long")


def _annuli(pivot: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows around one pivot, ``ANNULUS_ROWS`` at most."""
    edges = np.flatnonzero(np.concatenate(([True], pivot[1:] != pivot[:-1], [True])))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        for at in range(start, end, ANNULUS_ROWS):
            yield at, min(at + ANNULUS_ROWS, end)


def _search(index: DataFrame, queries: pa.Table, pivots: np.ndarray, k: int) -> DataFrame:
    """``(query_id, id, score)``: the best rows of each task for a bounded set of queries."""
    share = index.sparkSession.sparkContext.broadcast(
        (queries["id"].to_numpy(), matrix_of(queries["vector"]).astype(np.int32), queries["least"].to_numpy())
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, asked, least = share.value
        least = least.copy()
        lengths = np.square(asked.astype(float)).sum(axis=1)
        to_pivot = distances(asked, pivots)
        best = [np.zeros(0, np.int64)] * 3  # query position, score, id

        for batch in batches:
            ids, matrix = batch["id"].to_numpy(), matrix_of(batch["vector"])
            pivot, radius = batch["pivot"].to_numpy(), batch["radius"].to_numpy()
            squares = np.square(matrix.astype(float)).sum(axis=1)
            rings = []
            for start, end in _annuli(pivot):
                near = to_pivot[:, pivot[start]]
                gap = np.maximum(np.maximum(near - radius[start:end].max(), radius[start:end].min() - near), 0)
                # |q - x|^2 = |q|^2 + |x|^2 - 2 q.x, so a least distance gives a highest score; the slack covers rounding.
                highest = (lengths + squares[start:end].max() - np.square(gap)) / 2
                rings.append((gap.min(initial=np.inf), start, end, highest * (1 + 1e-9) + 1e-3 + 1e-9 * lengths))
            for _, start, end, highest in sorted(rings, key=lambda ring: ring[:3]):
                hopeful = np.flatnonzero(highest >= least)
                by_id = start + np.argsort(ids[start:end], kind="stable")
                for at in range(0, len(hopeful), QUERIES_PER_BLOCK):
                    part = hopeful[at : at + QUERIES_PER_BLOCK]
                    scores = products(asked[part], matrix[by_id])
                    scores[query_ids[part][:, None] == ids[by_id]] = NONE_YET
                    row, column = top_of_rows(scores, np.maximum(least[part], NONE_YET + 1), k)
                    new = part[row], scores[row, column], ids[by_id[column]]
                    best = [np.concatenate(pair) for pair in zip(best, new)]
                if len(best[0]) > 4 * k * len(least) or end == len(ids):
                    kept = first_of_each(*best, k)
                    best = [values[kept] for values in best]
                    full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
                    last = np.searchsorted(best[0], full, side="right") - 1
                    least[full] = np.maximum(least[full], best[1][last])
        query, score, found = (values[first_of_each(*best, k)] for values in best)
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(found), pa.array(score)], names=["query_id", "id", "score"])

    return index.mapInArrow(scan, "query_id long, id long, score long")


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows of ``vectors`` with the highest inner product with each query.

    Both frames have columns ``id`` and ``vector`` (whole numbers).  Queries are
    broadcast in sets of about ``QUERIES_AT_ONCE``, and each set scans the index once.
    """
    spark = vectors.sparkSession
    once = queries.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    both = vectors.where("id is not null").select("id", "vector", F.lit(False).alias("asked")).union(once.select("id", "vector", F.lit(True)))
    sample = both.orderBy(F.xxhash64("id"), "id", "vector").limit(PIVOTS).select("vector").toArrow()
    pivots = matrix_of(sample["vector"])
    # The id is part of the key, so that many copies of one vector still spread over tasks.
    order = ["pivot", "radius", "id"]
    index = stored(_with_keys(both, pivots).repartitionByRange(*order).sortWithinPartitions(*order), "vector_index")
    asked = stored(_scores_to_beat(index, k), "vector_queries")
    n_sets = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    rows = index.where("not asked")
    found = [
        _search(rows, asked.where(F.pmod(F.xxhash64("id"), F.lit(n_sets)) == i).toArrow(), pivots, k) for i in range(n_sets)
    ]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def run_vector_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best matches of every twentieth vector among all others."""
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(is_complete("embedding"))
    vectors = table.select(F.col("vec_id").alias("id"), whole_vector("embedding", SCALE).alias("vector"))
    return best_matches(vectors, vectors.where("id % 20 = 0")).withColumnRenamed("id", "vec_id")
