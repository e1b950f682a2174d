"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine c are sqrt(2 - 2c) apart.  A fixed rotation spreads
that distance over two blocks of coordinates, and at least one block holds no
more than its share of the squared distance.  So each block is joined by range
on its own: vectors are cut into slabs of its first coordinate, and only slabs
within reach of each other meet.  There the block's first half decides who is
looked at again: a part of the distance is never more than the whole.  Pairs
found in any block are then checked on the whole vectors.

Two wide blocks do better than many narrow ones.  Unrelated vectors come within
a narrow block's share by chance, and every block costs a copy of each vector in
each pair of slabs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import matrix, usable
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import reuse

COSINE = 0.9
BLOCKS = 2
ROWS_PER_SLAB = 8192
ROWS_AT_ONCE = 256
PAIRS_AT_ONCE = 1 << 16
SLACK = 1e-5


def rotation(size: int) -> np.ndarray:
    """The same random rotation in every run."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def blocks(size: int) -> list[slice]:
    """The coordinates of each block; a vector with fewer coordinates than blocks has one for each."""
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int).tolist()
    return [slice(i, j) for i, j in zip(edges, edges[1:])]


def share(size: int, block: int, cosine: float) -> float:
    """The squared distance that a block may hold when it is the one with the least for its width."""
    part = blocks(size)[block]
    return (2 - 2 * cosine) * (part.stop - part.start) / size + SLACK


def within(a: np.ndarray, b: np.ndarray, most: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose squared distance is at most ``most``, some rows of ``a`` at a time."""
    # Both squares ride along in the product, which then is the distance itself.
    square = lambda x: (x**2).sum(1, keepdims=True)
    a = np.hstack([-2 * a, square(a), np.ones((len(a), 1))]).astype(np.float32)
    b = np.hstack([b, np.ones((len(b), 1)), square(b)]).astype(np.float32).T.copy()
    for start in range(0, len(a), ROWS_AT_ONCE):
        at = np.flatnonzero(a[start : start + ROWS_AT_ONCE] @ b <= most)
        i, j = np.divmod(at, b.shape[1])
        yield i + start, j


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled by their largest part first, so tiny ones keep their direction."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` points the smallest point it is linked with, over any links (a, b)."""
    low = np.arange(n)
    while len(a):
        x, y = low[a], low[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low != low[low]).any():
            low = low[low]
    return low


def links_in_block(left: np.ndarray, right: np.ndarray | None, block: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs whose smallest share of the distance is in ``block``, so each pair comes up in one block only.

    ``right`` None: pairs within ``left``.
    """
    own = right is None
    right = left if own else right
    size = left.shape[1]
    parts, turn = blocks(size), rotation(size)
    x, y = left @ turn, right @ turn
    half = slice(parts[block].start, (parts[block].start + parts[block].stop + 1) // 2)
    for i, j in within(x[:, half], y[:, half], share(size, block, cosine)):
        if own:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), PAIRS_AT_ONCE):
            p, q = i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]
            near = np.einsum("ij,ij->i", left[p], right[q]) >= cosine
            p, q = p[near], q[near]
            gap = (x[p] - y[q]) ** 2
            shares = np.stack([gap[:, s].sum(1) / (s.stop - s.start) for s in parts])
            first = shares.argmin(0) == block
            yield p[first], q[first]


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for embeddings (vec_id, embedding).

    ``n_links`` counts the other rows at ``cosine`` or more.  Equal vectors are
    compared once for all.  Vectors that are null, zero or hold null or non-finite
    parts are linked with nothing, and vectors of different length never are.
    Every row is returned; rows that repeat a vec_id are vectors of their own.
    """
    rows = embeddings.select("vec_id", "embedding")
    counts = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = reuse(rows.withColumn("_vector", F.when(counts, F.xxhash64("embedding"))))
    same = rows.filter(F.col("_vector").isNotNull()).groupBy("_vector", "embedding").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")
    )
    same = reuse(same.withColumn("size", F.size("embedding")))

    @F.pandas_udf("array<double>")
    def leads(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for size, group in vectors.groupby(vectors.map(len)):
            found = (unit(matrix(group)) @ rotation(size))[:, [s.start for s in blocks(size)]]
            out.loc[group.index] = list(found)
        return out

    lines = same.select("node", "copies", "embedding", "size", F.posexplode(leads("embedding")).alias("block", "lead"))
    number = {r["size"]: math.ceil(r["count"] / ROWS_PER_SLAB) for r in same.groupBy("size").count().collect()}
    most = max(number.values(), default=1)
    cuts: dict[tuple[int, int], np.ndarray] = {}
    if most > 1:
        steps = F.array(*[F.lit(i / most) for i in range(1, most)])
        for r in lines.groupBy("size", "block").agg(F.percentile_approx("lead", steps, F.lit(100 * most)).alias("cuts")).collect():
            cuts[r["size"], r["block"]] = np.unique(r["cuts"])

    @F.pandas_udf("array<struct<low:int,high:int,right:boolean>>")
    def tiles(size: pd.Series, block: pd.Series, lead: pd.Series) -> pd.Series:
        """The pairs of slabs in which a vector can meet a neighbour, and its side there."""
        found = []
        for s, k, x in zip(size, block, lead):
            edge = cuts.get((s, k), np.empty(0))
            own = int(np.searchsorted(edge, x, side="right"))
            reach = math.sqrt(share(s, k, cosine))
            first, last = (int(np.searchsorted(edge, x + d, side="right")) for d in (-reach, reach))
            found.append([(i, own, True) for i in range(first, own)] + [(own, i, False) for i in range(own, last + 1)])
        return pd.Series(found)

    def join(batch: pd.DataFrame) -> pd.DataFrame:
        block = int(batch["block"].iloc[0])
        node, copies = batch["node"].to_numpy(), batch["copies"].to_numpy()
        vectors, side = unit(matrix(batch["embedding"])), batch["right"].to_numpy()
        at = [np.flatnonzero(~side), np.flatnonzero(side)]
        inside = batch["low"].iloc[0] == batch["high"].iloc[0]
        links, spans = np.zeros(len(node), np.int64), []
        for p, q in links_in_block(vectors[at[0]], None if inside else vectors[at[1]], block, cosine):
            p, q = at[0][p], at[0 if inside else 1][q]
            np.add.at(links, p, copies[q])
            np.add.at(links, q, copies[p])
            low = spanning(p, q, len(node))
            moved = np.flatnonzero(low != np.arange(len(node)))
            spans.append(np.stack([moved, low[moved]]))
        low = spanning(*np.concatenate([np.zeros((2, 0), np.int64), *spans], axis=1), len(node))
        some = links > 0
        return pd.DataFrame({"node": node[some], "links": links[some], "other": node[low[some]]})

    spread = lines.withColumn("_tile", F.explode(tiles("size", "block", "lead"))).select("node", "copies", "embedding", "size", "block", "_tile.*")
    found = reuse(spread.groupBy("size", "block", "low", "high").applyInPandas(join, "node long, links long, other long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "other").withColumnRenamed("vertex", "node")
    named = same.select("_vector", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    named = named.withColumn("_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1).withColumn("_group", F.coalesce("component", "node"))
    return rows.join(named.select("_vector", "_links", "_group"), "_vector", "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("_group", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
