"""Exact top-k inner products without random access.

For each dimension the vectors lie in a list sorted by their value there.  A
query reads its lists from the end that suits its sign.  What it has read of a
vector bounds the score from below and, with the lists' next values, from above.
Vectors whose upper bound is under the k-th lower bound are out.  Once few are
left, their scores are completed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import matrix, usable
from ledgerlens.session import reuse

SCALE = 1024
VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 512
DEPTHS = (0.125, 0.5, 1.0)
FEW = 0.02


def best_matches(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that hold every query's k best, as row numbers.

    ``own`` and ``ids`` name queries and vectors; a query doesn't meet its own name.
    """
    n, m = len(vectors), len(queries)
    order = np.argsort(vectors, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], 0)
    ordered = np.take_along_axis(vectors, order, 0)
    sides = [(np.maximum(queries, 0).T, n - 1 - rank, ordered[::-1]), (np.minimum(queries, 0).T, rank, ordered)]

    read = np.zeros((n, m))
    barred = ids[:, None] == own[None, :]
    done = 0
    for depth in DEPTHS:
        upto = math.ceil(n * depth)
        low, high = np.zeros((n, m)), np.zeros((n, m))
        for weight, place, values in sides:
            read += np.where((place >= done) & (place < upto), vectors, 0) @ weight
            if upto < n:
                unread = (place >= upto).astype(float)
                high += unread @ (weight * values[upto][:, None])
                low += unread @ (weight * values[-1][:, None])
        low += read
        high += read
        low[barred] = -np.inf
        kth = np.partition(low, n - k, axis=0)[n - k] if n > k else np.full(m, -np.inf)
        left = (high >= kth) & ~barred
        done = upto
        if left.mean() <= FEW:
            break
    vector, query = np.nonzero(left)
    return query, vector


def top_matches(embeddings: DataFrame, every: int = 100, k: int = 10, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest integer inner products.

    Queries are the rows whose vec_id is divisible by ``every``; they meet every row
    but those of their own vec_id.  Components count as floor(scale * x).  Ties go to
    the smaller vec_id.  Vectors that are null or hold null or non-finite parts, and
    rows without vec_id, take no part; vectors only meet others of their length.  Of
    rows that repeat a vec_id, the smallest vector counts.  Every block of queries
    meets every block of vectors, and each pair of blocks gives its k best.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fit = embeddings.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    rows = reuse(fit.select("vec_id", whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    asked = F.col("vec_id") % every == 0
    n, q = rows.agg(F.count(F.lit(1)), F.count_if(asked)).first()
    n_blocks, q_blocks = max(1, math.ceil(n / VECTORS_PER_BLOCK)), max(1, math.ceil(q / QUERIES_PER_BLOCK))
    block = lambda count, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = rows.withColumn("size", F.size("vector"))
    stored = rows.select("vec_id", "vector", "size", block(n_blocks, 1).alias("_v"), each(q_blocks).alias("_q"))
    queries = rows.filter(asked).select("vec_id", "vector", "size", block(q_blocks, 2).alias("_q"), each(n_blocks).alias("_v"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})
        own, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        asked, held = matrix(left["vector"]), matrix(right["vector"])
        query, vector = best_matches(asked, held, own, ids, k)
        score = np.concatenate([np.einsum("ij,ij->i", asked[query[i : i + 65536]], held[vector[i : i + 65536]]) for i in range(0, max(1, len(query)), 65536)])
        order = np.lexsort((ids[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < k
        return pd.DataFrame({"query_id": own[query[top]], "vec_id": ids[vector[top]], "score": score[top].astype(np.int64)})

    keys = ("_q", "_v", "size")
    found = queries.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
