"""Exact top-k inner-product search by columnar branch and bound.

Vectors are packed into blocks stored dimension by dimension. Scores build up
over groups of dimensions; after each group a pair is dropped once even the
remaining length of both vectors cannot lift it to the query's current k-th
best score. Blocks hold vectors of similar length, so that a block of short ones is
often skipped unread. Nothing that could still enter the result is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Scores are whole numbers; this covers the rounding of the square roots in their bounds.
ROUNDING = 2.0

BLOCK = "width int, n int, longest double, ids binary, components binary"


def pack_blocks(frames: Iterator[pd.DataFrame], scale: float, size: int) -> Iterator[pd.DataFrame]:
    """Blocks of at most `size` quantised vectors of one width, the longest first, components stored dimension by dimension."""
    for frame in frames:
        frame = frame[frame["id"].notna() & frame["vector"].notna()]
        widths = frame["vector"].map(len)
        for width, rows in frame.groupby(widths):
            if not width:
                continue
            values = np.array([np.asarray(v, np.float64) for v in rows["vector"]])  # a null component becomes NaN
            finite = np.isfinite(values).all(axis=1)
            ids, values = rows["id"].to_numpy(np.int64)[finite], np.floor(values[finite] * scale)
            lengths = np.sqrt(np.square(values).sum(axis=1))
            order = np.argsort(-lengths, kind="stable")
            ids, values, lengths = ids[order], values[order], lengths[order]
            for k in range(0, len(ids), size):
                part = np.ascontiguousarray(values[k : k + size].T)
                components = part.astype(np.float32 if np.abs(part).max() < 2**24 else np.float64).tobytes()
                yield pd.DataFrame([(width, part.shape[1], lengths[k], ids[k : k + size].tobytes(), components)], columns=["width", "n", "longest", "ids", "components"])


def unpack(width: int, n: int, ids: bytes, components: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(components, np.float32 if len(components) == 4 * width * n else np.float64)
    return np.frombuffer(ids, np.int64), values.reshape(width, n)


class BestOfQueries:
    """The k best candidates so far of each query in one block."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, k: int, step: int = 16) -> None:
        self.ids, self.values, self.k, self.step = ids, values, k, step
        self.rest = self._rest(values)
        self.lengths = np.sqrt(np.square(values, dtype=np.float64).sum(axis=0))
        self.floor = np.full(len(ids), -np.inf)
        self.best = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))  # query, score, candidate id

    def _rest(self, values: np.ndarray) -> np.ndarray:
        """Length of each vector over the dimensions from each group's end on."""
        squares = np.square(values, dtype=np.float64)
        return np.array([np.sqrt(squares[d:].sum(axis=0)) for d in range(self.step, len(values) + self.step, self.step)])

    def can_gain(self, longest: float) -> bool:
        """Whether a vector of at most this length could still enter any query's best."""
        return bool((self.lengths * longest >= self.floor - ROUNDING).any())

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Score a block of candidates and keep each query's k best, ties to the smaller id."""
        rest, longest = self._rest(values), np.sqrt(np.square(values, dtype=np.float64).sum(axis=0)).max()
        exact = np.float32 if longest * self.lengths.max() < 2**24 else np.float64
        mine, theirs = self.values.astype(exact), values.astype(exact)
        scores, pairs = np.zeros((len(self.ids), len(ids)), exact), None
        for group, d in enumerate(range(0, len(values), self.step)):
            a, b = mine[d : d + self.step], theirs[d : d + self.step]
            if pairs is None:
                scores += a.T @ b
                reach = scores + self.rest[group][:, None] * rest[group]
                alive = reach >= self.floor[:, None] - ROUNDING
                if np.count_nonzero(alive) < 0.05 * alive.size:
                    pairs = np.nonzero(alive)
                    flat = scores[pairs]
            else:
                q, c = pairs
                flat = flat + np.einsum("ij,ij->j", a[:, q], b[:, c])
                keep = flat + self.rest[group][q] * rest[group][c] >= self.floor[q] - ROUNDING
                pairs, flat = (q[keep], c[keep]), flat[keep]
        if pairs is None:
            pairs = np.nonzero(scores >= self.floor[:, None])
            flat = scores[pairs]
        q, c = pairs
        other = self.ids[q] != ids[c]
        q, flat, found = q[other], flat[other].astype(np.float64), ids[c[other]]
        q, flat, found = (np.concatenate(x) for x in zip(self.best, (q, flat, found)))
        order = np.lexsort((found, -flat, q))
        q, flat, found = q[order], flat[order], found[order]
        first = np.searchsorted(q, np.arange(len(self.ids)))
        rank = np.arange(len(q)) - first[q]
        self.best = q[rank < self.k], flat[rank < self.k], found[rank < self.k]
        full = rank == self.k - 1
        self.floor[q[full]] = flat[full]


def search_blocks(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Best candidates of each query block over the candidate blocks that follow it in this task."""

    def rows(best: BestOfQueries) -> pd.DataFrame:
        q, scores, found = best.best
        return pd.DataFrame({"query_id": best.ids[q], "vec_id": found, "score": scores.astype(np.int64)})

    now, best = None, None
    for frame in frames:
        for row in frame.itertuples(index=False):
            if row.width != row.candidate_width:
                continue
            if now != (row.width, row.query_ids, row.query_components):
                if best:
                    yield rows(best)
                now = (row.width, row.query_ids, row.query_components)
                best = BestOfQueries(*unpack(row.width, row.query_n, row.query_ids, row.query_components), k)
            if best.can_gain(row.longest):
                best.add(*unpack(row.width, row.n, row.ids, row.components))
    if best:
        yield rows(best)


def top_k(queries: DataFrame, candidates: DataFrame, k: int, scale: float = 64.0, block: int = 2048) -> DataFrame:
    """Each query's k candidates of highest inner product, ranked from 1, ties to the smaller id.

    Both inputs have columns `id` (long) and `vector`; components count as
    floor(scale * x), and sums up to 2**53 are exact. Vectors that are null or
    empty, lack an id, or hold a null or non-finite component take no part;
    vectors of different widths never meet, and a query never finds its own id.
    Repeated query ids count once, repeated candidates each count.

    A query block skips the candidate blocks whose longest vector cannot reach the
    current k-th best score of any of its queries, and meets all others; a task
    holds two blocks and the running best of one query block.
    """
    spark = queries.sparkSession
    blocks = lambda rows, size: rows.select("id", "vector").mapInPandas(lambda frames: pack_blocks(frames, scale, size), BLOCK)
    ours = blocks(queries.dropDuplicates(["id"]), block // 2).select("width", F.col("n").alias("query_n"), F.col("ids").alias("query_ids"), F.col("components").alias("query_components"))
    theirs = blocks(candidates, block).withColumnRenamed("width", "candidate_width")
    tasks = spark.sparkContext.defaultParallelism
    found = ours.repartition(tasks).crossJoin(theirs).mapInPandas(lambda frames: search_blocks(frames, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return top_k(vectors.where("id % 20 = 0"), vectors, 20)
