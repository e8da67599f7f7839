"""Exact top-k search by inner product with a dual-tree cover-tree search.

Queries and data are cut into blocks, and every block of queries meets every
block of data once. Inside such a pair both sides are indexed by a cover tree:
a node stands for a contiguous range of vectors within a covering radius of
its centre, and its children cover it with half the radius. The search walks
pairs of nodes, most promising first. No inner product between two nodes can
exceed

    q.c + |q| r + |c| s + r s      (centres q and c, radii s and r),

so a pair whose bound is below the worst k-th score among the node's queries
is dropped with everything under it. The k best of each pair of blocks are
merged per query at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.session import ensure_checkpoint_dir
from leadflow.sources.tables import read_table

K = 5
QUERY_EVERY = 50
SCALE = 256
BLOCK_QUERIES, BLOCK_VECTORS = 2_000, 10_000
LEAF = 48
NO_SCORE = np.iinfo(np.int64).min


class CoverTree:
    """Vectors reordered so that each node covers a range of them."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.low, self.high, self.centre, self.radius, self.children = [], [], [], [], []
        self._vectors = vectors
        self._add(0, len(vectors))
        work = [0]
        while work:
            node = work.pop()
            if self.high[node] - self.low[node] > LEAF and self.radius[node] > 0:
                self._split(node)
                work += self.children[node]
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)
        self.norm = np.linalg.norm(self.centre, axis=1)
        self.vectors = vectors[self.order]

    def _add(self, low: int, high: int) -> int:
        points = self._vectors[self.order[low:high]]
        centre = points.mean(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.centre.append(centre)
        self.radius.append(float(np.sqrt(((points - centre) ** 2).sum(axis=1).max())))
        self.children.append([])
        return len(self.low) - 1

    def _split(self, node: int) -> None:
        """Children around points that are more than half the radius apart, each point with its nearest."""
        low, high = self.low[node], self.high[node]
        members = self.order[low:high]
        points = self._vectors[members]
        nearest = ((points - self.centre[node]) ** 2).sum(axis=1)
        owner = np.zeros(len(points), dtype=np.int64)
        reach, count = (self.radius[node] / 2) ** 2, 0
        # the farthest point left becomes the next centre; more children than leaves would not help the search
        while count < 2 or (nearest.max() > reach and count < max(2, len(points) // LEAF)):
            far = int(nearest.argmax())
            distance = ((points - points[far]) ** 2).sum(axis=1)
            closer = distance < nearest if count else np.ones(len(points), dtype=bool)
            owner[closer], nearest = count, np.where(closer, distance, nearest)
            count += 1
        order = np.argsort(owner, kind="stable")
        self.order[low:high] = members[order]
        edges = low + np.append(0, np.cumsum(np.bincount(owner, minlength=count)))
        self.children[node] = [self._add(int(a), int(b)) for a, b in zip(edges[:-1], edges[1:], strict=True) if a < b]


def top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's k best vectors with another id; ties go to the smaller id.

    Components must be whole numbers whose inner products stay below 2^53, so that sums are exact.
    """
    asked, data = CoverTree(queries), CoverTree(vectors)
    query_ids, ids = query_ids[asked.order], ids[data.order]
    scores = np.full((len(queries), k), NO_SCORE)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    work = [(math.inf, 0, 0)]
    while work:
        bound, q, d = work.pop()
        rows = slice(asked.low[q], asked.high[q])
        if bound < scores[rows, -1].min():
            continue
        if not asked.children[q] and not data.children[d]:
            cols = slice(data.low[d], data.high[d])
            new = np.rint(asked.vectors[rows] @ data.vectors[cols].T).astype(np.int64)
            names = np.broadcast_to(ids[cols], new.shape)
            new = np.where(names == query_ids[rows, None], NO_SCORE, new)
            better = np.flatnonzero((new >= scores[rows, -1:]).any(axis=1))
            if len(better):
                at = asked.low[q] + better
                both = np.concatenate([scores[at], new[better]], axis=1)
                who = np.concatenate([found[at], names[better]], axis=1)
                best = np.lexsort((who, -both.astype(np.float64)), axis=1)[:, :k]
                scores[at] = np.take_along_axis(both, best, axis=1)
                found[at] = np.take_along_axis(who, best, axis=1)
            continue
        if data.children[d] and (not asked.children[q] or data.radius[d] >= asked.radius[q]):
            pairs = [(q, c) for c in data.children[d]]
        else:
            pairs = [(c, d) for c in asked.children[q]]
        left, right = np.array(pairs).T
        r, s = data.radius[right], asked.radius[left]
        bounds = ((asked.centre[left] * data.centre[right]).sum(axis=1) + asked.norm[left] * r
                  + data.norm[right] * s + r * s) * (1 + 1e-9) + 1e-3
        work += [(float(bounds[i]), *pairs[i]) for i in np.argsort(bounds)]
    row, place = np.nonzero(scores != NO_SCORE)
    return query_ids[row], found[row, place], scores[row, place]


def whole_components(vector: Column) -> Column:
    """floor(SCALE * x) of each component; NULL if the vector is NULL, empty, or holds a NULL or non-finite one."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(-1, width)


def search(queries: DataFrame, data: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score) for (vec_id, vector) rows of whole-number components.

    All k best are returned, fewer if there are fewer candidates. Only vectors of equal length are compared.
    Rows with a NULL id or vector take no part. Queries that share an id count once.
    """
    ensure_checkpoint_dir(data.sparkSession)
    data = data.where("vec_id IS NOT NULL AND vector IS NOT NULL").checkpoint()
    queries = queries.where("vec_id IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["vec_id"]).checkpoint()
    n_q, n_d = (max(1, math.ceil(x.count() / size)) for x, size in ((queries, BLOCK_QUERIES), (data, BLOCK_VECTORS)))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("width", F.size("vector")))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            parts = (np.zeros(0, np.int64),) * 3
        else:
            width = left["width"][0].as_py()
            parts = top_k(left["vec_id"].to_numpy(), _matrix(left["vector"], width),
                          right["vec_id"].to_numpy(), _matrix(right["vector"], width), k)
        return pa.table([pa.array(x) for x in parts], names=["query_id", "vec_id", "score"])

    keys = ["width", "q_block", "d_block"]
    partial = dealt(queries, "q_block", n_q, "d_block", n_d).groupBy(*keys).cogroup(
        dealt(data, "d_block", n_d, "q_block", n_q).groupBy(*keys)).applyInArrow(
        best, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The K best matches among all embeddings for every QUERY_EVERY-th one."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding")).alias("vector"))
    return search(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
