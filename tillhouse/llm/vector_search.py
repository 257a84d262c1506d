"""Exact top-k inner-product search that skips vectors by their distances to pivots."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import stored

SCALE = 1024


def _whole(vectors: DataFrame) -> DataFrame:
    """vec_id and v, the components times 1024 rounded down; vectors with unusable components are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    rows, pivots = rows.astype(np.float64), pivots.astype(np.float64)
    squares = (rows ** 2).sum(1)[:, None] - 2 * rows @ pivots.T + (pivots ** 2).sum(1)
    return np.sqrt(np.maximum(squares, 0))


def _best(ids, rows, far, query_ids, queries, query_far, k, step=256):
    """(query, id, score) of the k best rows for each query but the query's own row, by pivot elimination.

    The largest difference between two vectors' distances to a pivot is a lower bound of their own
    distance, which bounds their inner product from above. Rows are scored in order of that bound
    until it falls below the k-th best score found.
    """
    norms = (rows.astype(np.float64) ** 2).sum(1)
    for n, (own, own_far) in enumerate(zip(queries, query_far)):
        least = np.zeros(len(rows))
        for p in range(far.shape[1]):
            np.maximum(least, np.abs(far[:, p] - own_far[p]), out=least)
        least = np.maximum(least * (1 - 1e-9) - 1e-3, 0)  # rounding never rules out a row
        bound = (norms + float(own @ own) - least ** 2) / 2 + 1e-3
        order, best = np.argsort(-bound, kind="stable"), []
        order = order[~((ids[order] == query_ids[n]) & (rows[order] == own).all(axis=1))]
        for at in range(0, len(order), step):
            part = order[at:at + step]
            if len(best) == k and bound[part[0]] < best[0][0]:
                break
            for score, i in sorted(zip((rows[part] @ own).tolist(), ids[part].tolist()), key=lambda x: (-x[0], x[1])):
                if len(best) == k and (score, -i) <= best[0]:
                    break
                (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -i))
        for score, i in best:
            yield query_ids[n], -i, score


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 32, block: int = 20_000) -> DataFrame:
    """The k highest integer inner products of every query: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and embedding; components become floor(1024 * x). The
    rows that match ``is_query`` are looked up among all rows but themselves. Ties go to the smaller
    vec_id. Null vectors, vectors with null or non-finite components and rows without a vec_id take
    no part; where lengths differ, shorter vectors count as extended by zeros. Rows equal in vec_id
    and vector count once. Different vectors may share a vec_id: each is a candidate, and the
    smallest of them is the query. Other columns are ignored.

    The distances of every vector to ``pivots`` pivots are stored once. Queries are taken in blocks
    of about ``block`` rows, which bounds what a task holds; each block passes over all vectors.
    """
    whole = _whole(vectors)
    width = max(1, whole.agg(F.max(F.size("v"))).first()[0] or 0)
    zeros = F.array_repeat(F.lit(0).cast("bigint"), width - F.size("v"))
    whole = whole.select("vec_id", F.concat("v", zeros).alias("v")).distinct()
    sample = np.array([r.v for r in whole.limit(2048).collect()], np.int64).reshape(-1, width)  # which pivots only changes the speed
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    chosen, gap = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(pivots, len(sample)):  # each next pivot is the vector farthest from those chosen
        gap = np.minimum(gap, _distances(sample, sample[chosen[-1:]])[:, 0])
        chosen.append(int(gap.argmax()))
    centres = sample[chosen]

    def measure(batches):
        for batch in batches:
            far = _distances(_matrix(batch.column(1), width), centres)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float64()))], ["vec_id", "v", "far"])

    table = stored(whole.mapInArrow(measure, "vec_id bigint, v array<bigint>, far array<double>"))
    queries = whole.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    asked = table.where(is_query).groupBy("vec_id").agg(F.min(F.struct("v", "far")).alias("own")).select("vec_id", "own.*")
    blocks = max(1, math.ceil(asked.count() / block))
    for b in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        if not own.num_rows:
            continue
        own = own.combine_chunks()
        own_ids, own_v, own_far = (c.combine_chunks() for c in own.columns)
        held = whole.sparkSession.sparkContext.broadcast(
            (own_ids.to_pylist(), _matrix(own_v, width).copy(), _matrix(own_far, len(centres)).copy()))

        def search(batches, held=held):
            for batch in batches:
                ids = batch.column(0).to_numpy()
                found = [*_best(ids, _matrix(batch.column(1), width), _matrix(batch.column(2), len(centres)), *held.value, k)]
                yield pa.RecordBatch.from_pylist([{"query_id": q, "vec_id": i, "score": s} for q, i, s in found],
                                                 pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))

        queries = queries.union(table.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = queries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
