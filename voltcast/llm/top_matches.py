"""Exact top matches by inner product: branch and bound over columns.

Queries are sent to the tasks in blocks of bounded size, and candidates are read where they lie. There
they are laid out dimension by dimension. Products are added up for one block of dimensions after the
other; what the others can still add is bounded by the remaining lengths of the two vectors. A candidate
that can no longer reach the best matches that the task has found so far is dropped, and the survivors are
compacted before the next block. Only the best matches of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.llm.common import against_all, one_row_each, read, scratch_folder, stored, vectors_of

#: Candidates looked at together, and dimensions that are added up at a time.
CANDIDATES, DIMENSIONS = 4096, 16
_FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component."""
    return F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(True))


class BestMatches:
    """The ``k`` best candidates of every query among those seen so far, ties to the smaller vec_id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(ids)

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.found[query][0], ids]), np.concatenate([self.found[query][1], scores.astype(np.int64)])
        order = np.lexsort((ids, -scores))[:self.k]
        self.found[query] = ids[order], scores[order]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take candidates in, whose vectors are as wide as those of the queries."""
        width = vectors.shape[1]
        if not len(ids) or not len(self.ids):
            return
        if width and np.abs(self.vectors).max() * np.abs(vectors).max() * width >= 2**53:
            self._add_large(ids, vectors)
            return
        heavy = np.argsort(-(vectors**2).sum(axis=0), kind="stable")
        asked, columns = self.vectors[:, heavy], np.ascontiguousarray(vectors[:, heavy].T)
        edges = [*range(0, width, DIMENSIONS), width]
        left = [np.sqrt((columns[e:]**2).sum(axis=0)) for e in edges]
        first = asked[:, :DIMENSIONS] @ columns[:DIMENSIONS]
        for i, (query_id, query, score) in enumerate(zip(self.ids, asked, first)):
            alive = np.flatnonzero(ids != query_id)
            score = score[alive]
            known = self.found[i][1][-1] if len(self.found[i][1]) == self.k else -np.inf
            for begin, end, rest in zip(edges[1:], edges[2:], left[1:]):
                reached = known
                if len(alive) > self.k:
                    top = np.argpartition(-score, self.k - 1)[:self.k]
                    reached = max(known, (score[top] + query[begin:] @ columns[begin:, alive[top]]).min())
                stay = score + np.linalg.norm(query[begin:]) * rest[alive] * (1 + 1e-9) + 1e-6 >= reached
                alive, score = alive[stay], score[stay]
                score = score + query[begin:end] @ columns[begin:end, alive]
            self._keep(i, ids[alive], score)

    def _add_large(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """The same with Python's whole numbers, for components too large for exact floating-point sums."""
        exact = [[int(x) for x in vector] for vector in vectors]
        for i, (query_id, query) in enumerate(zip(self.ids, self.vectors)):
            query, others = [int(x) for x in query], np.flatnonzero(ids != query_id)
            scores = [min(max(sum(a * b for a, b in zip(query, exact[j])), 1 - 2**63), 2**63 - 1) for j in others]
            self._keep(i, ids[others], np.array(scores, dtype=np.int64))

    def rows(self) -> pa.RecordBatch:
        found = [np.concatenate([[0], *x]).astype(np.int64)[1:] for x in zip(*self.found)] or [np.zeros(0, dtype=np.int64)] * 2
        ids = np.repeat(self.ids, [len(x) for x, _ in self.found])
        return pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, found)], names=["query_id", "vec_id", "score"])


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: for every query its ``k`` candidates of highest inner product.

    Both tables have vec_id and vector, an array of whole numbers below 2^53. Candidates with the query's own
    vec_id are left out, ties go to the smaller vec_id, and a query with fewer candidates gets all.
    Vectors of different length are compared as if the shorter one ended in zeros. Scores beyond
    64 bits are cut off there. Equal vectors under different ids all take part. Of rows with one vec_id the
    one with the smallest vector counts; those where it is null, or the vector is, take no part.
    """
    folder = scratch_folder(queries.sparkSession, "top-matches")
    queries, candidates = (stored(one_row_each(df.select(F.col("vec_id").cast("long"), "vector").where("vector IS NOT NULL"), "vec_id", "vector"),
                                  f"{folder}/{name}") for df, name in ((queries, "queries"), (candidates, "candidates")))

    def matched(block: pa.Table, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = (block[name].combine_chunks() for name in ("vec_id", "vector"))
        best = BestMatches(ids.to_numpy(), vectors_of(vectors, width), k)
        for batch in batches:
            for first in range(0, len(batch), CANDIDATES):
                part = batch.slice(first, CANDIDATES)
                best.add(part["vec_id"].to_numpy(), vectors_of(part["vector"], width))
        yield best.rows()

    found = against_all(queries, candidates, f"{folder}/found", _FOUND, matched)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest vectors to every fiftieth vector."""
    vectors = (read(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
               .select("vec_id", whole_numbers(F.col("embedding")).alias("vector")))
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors)
