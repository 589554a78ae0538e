"""Near-duplicate documents: an inverted join on MinHash signature coordinates.

1. Every text gets a MinHash signature over its word shingles. Texts with the same words in the
   same order count as one from here on.
2. Documents are posted under their (coordinate, value) pairs. Two signatures that agree in at
   least ``t`` of ``k`` coordinates share one of the ``k - t + 1`` rarest pairs of either, so only
   this prefix is posted; passages that very many documents share stay out of the lists.
3. Within a posting list, signatures are compared and collisions counted. Pairs at or above the
   threshold join a cluster; pairs already in one cluster are skipped.
4. Within a cluster, full shingle sets decide which documents are linked. Clusters and lists of
   any size are cut into blocks that meet in pairs, so a task's memory is bounded and no pair is lost.

``t`` is derived from the similarity, so that a pair just at the limit is missed with a chance
below one in ten million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import (block_pairs, connected_components, if_small, read, scratch_folder,
                                 sorted_groups, stored, stored_from_texts)
from voltcast.llm.shingles import WordHasher, mix, shingle_sets

#: Coordinates of a signature.
COORDINATES = 64
#: Chance to miss a pair whose similarity is exactly at the limit.
MISS = 1e-7
#: Members of a posting list, and of a cluster, that one task compares at a time.
LIST_BLOCK, CLUSTER_BLOCK = 20_000, 4_000
_CELLS = 1 << 20


def collision_threshold(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """Most collisions that a pair at ``similarity`` falls short of with a chance of at most ``miss``."""
    chance, t = 0.0, 0
    while t < coordinates:
        chance += math.comb(coordinates, t) * similarity**t * (1 - similarity) ** (coordinates - t)
        if chance > miss:
            break
        t += 1
    return max(1, t)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest hash of the shingles under each of the ``factors``, as unsigned 32-bit numbers."""
    out = np.full(len(factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(shingles), 1024):
        hashed = (shingles[i:i + 1024, None] * factors) >> np.uint64(32)
        np.minimum(out, hashed.min(axis=0).astype(np.uint32), out=out)
    return out


def _factors(coordinates: int) -> np.ndarray:
    return np.random.default_rng(8).integers(1, 1 << 63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _tokens(signatures: np.ndarray) -> np.ndarray:
    """One number for each (coordinate, value) pair."""
    return mix(signatures.astype(np.uint64) + (np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32)))


def _matrix(column: pd.Series | pa.Array) -> np.ndarray:
    rows = column.to_pylist() if isinstance(column, pa.Array) else column.tolist()
    return np.frombuffer(b"".join(rows), dtype=np.uint32).reshape(len(rows), -1)


def signatures(docs: DataFrame, width: int, coordinates: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, words (hash of the word sequence, 0 without words), signature."""
    factors = _factors(coordinates)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = [x or b"" for x in batch["text"].cast(pa.binary()).to_pylist()]
            sizes, words, signs = [], [], []
            for shingles, whole in shingle_sets(texts, hasher, width):
                sizes.append(len(shingles))
                words.append(whole)
                signs.append(signature(shingles, factors).tobytes() if len(shingles) else b"")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()),
                 pa.array(np.array(words, dtype=np.uint64).view(np.int64)), pa.array(signs, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "words", "signature"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(signed, "doc_id long, text_hash long, n_shingles long, words long, signature binary")


def frequent_cells(nodes: DataFrame) -> np.ndarray:
    """How often (coordinate, value) pairs occur, by cell of a fixed number of cells; 0 for ordinary ones.

    The counts only decide the order in which pairs are posted, so any counts give the same links.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELLS, dtype=np.int64)
        for batch in batches:
            counts += np.bincount((_tokens(_matrix(batch["signature"])) % np.uint64(_CELLS)).ravel().astype(np.int64),
                                  minlength=_CELLS)
        cells = np.flatnonzero(counts > 4 + 4 * counts.mean())
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])

    out = np.zeros(_CELLS, dtype=np.int64)
    for cell, n in nodes.select("signature").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        out[cell] = n
    return out


def postings(nodes: DataFrame, prefix: int) -> DataFrame:
    """token, words: every document under its ``prefix`` rarest (coordinate, value) pairs."""
    often = nodes.sparkSession.sparkContext.broadcast(frequent_cells(nodes))

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            tokens = _tokens(_matrix(batch["signature"]))
            order = np.lexsort((tokens, often.value[(tokens % np.uint64(_CELLS)).astype(np.int64)]))
            first = np.take_along_axis(tokens, order[:, :prefix], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first.ravel().view(np.int64)), pa.array(np.repeat(batch["words"].to_numpy(), first.shape[1]))],
                names=["token", "words"])

    return nodes.select("words", "signature").mapInArrow(posted, "token long, words long")


def spanning_links(near, n: int) -> Iterator[tuple[int, int]]:
    """Links that join each component of ``n`` members, without comparing members of one component.

    ``near(i, rest)`` tells which of the members ``rest`` are linked with member ``i``.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            i = todo.pop()
            linked = near(i, rest)
            for j in rest[linked]:
                yield i, j
            todo.extend(rest[linked])
            rest = rest[~linked]


def _links(group: pd.DataFrame, near) -> pd.DataFrame:
    ids = group["words"].to_numpy()
    found = np.array(list(spanning_links(near, len(ids))), dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})


def _joined(frames: Iterator[pd.DataFrame], rows: int = 5000) -> Iterator[pd.DataFrame]:
    held, n = [], 0
    for frame in frames:
        if len(frame):
            held.append(frame)
            n += len(frame)
        if n >= rows:
            yield pd.concat(held)
            held, n = [], 0
    if held:
        yield pd.concat(held)


def candidate_links(nodes: DataFrame, threshold: int, coordinates: int, folder: str) -> DataFrame:
    """a, b: links that tie together all documents whose signatures collide often enough."""
    posted = stored(postings(nodes, coordinates - threshold + 1), f"{folder}/postings")
    lists = posted.groupBy("token").agg(F.count("*").alias("size")).where("size > 1")
    parts = (posted.join(lists, "token").select("token", "words", F.explode(block_pairs(F.col("words"), F.col("size"),
                                                                                       LIST_BLOCK)).alias("part"))
             .join(nodes.select("words", "signature"), "words"))

    def collided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(group: pd.DataFrame) -> pd.DataFrame:
            signs = _matrix(group["signature"])
            return _links(group, lambda i, rest: (signs[rest] == signs[i]).sum(axis=1) >= threshold)
        return _joined(map(linked, sorted_groups(batches, ["token", "part"])))

    return (parts.repartition("token", "part").sortWithinPartitions("token", "part", "words")
            .mapInPandas(collided, "a long, b long").distinct())


def confirmed_links(docs: DataFrame, nodes: DataFrame, clusters: DataFrame, width: int, similarity: float) -> DataFrame:
    """a, b: links that tie together all documents of a cluster that are similar by their full sets."""
    percent = round(similarity * 100)
    sizes = clusters.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct()).join(sizes, "root")
    chosen = (nodes.join(members, nodes["words"] == members["node"])
              .select(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"), "words", "root",
                      F.explode(block_pairs(F.col("words"), F.col("size"), CLUSTER_BLOCK)).alias("part")))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    rows = texts.join(if_small(chosen), F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash")))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher()

        def linked(group: pd.DataFrame) -> pd.DataFrame:
            group = group.drop_duplicates("words")
            sets = [s for s, _ in shingle_sets([t.encode() for t in group["text"]], hasher, width)]
            size = np.array([len(s) for s in sets])
            names, flat = np.unique(np.concatenate(sets), return_inverse=True)
            begin = np.concatenate([[0], np.cumsum(size)])
            held = np.zeros(len(names), dtype=bool)

            def near(i: int, rest: np.ndarray) -> np.ndarray:
                small, large = np.minimum(size[rest], size[i]), np.maximum(size[rest], size[i])
                out = np.zeros(len(rest), dtype=bool)
                fit = np.flatnonzero(100 * small >= percent * large)
                if not len(fit):
                    return out
                held[flat[begin[i]:begin[i + 1]]] = True
                if len(fit) < 8:
                    both = np.array([np.count_nonzero(held[flat[begin[j]:begin[j + 1]]]) for j in rest[fit]])
                else:
                    long = size[rest[fit]]
                    first = np.cumsum(long) - long
                    at = np.arange(long.sum()) + np.repeat(begin[rest[fit]] - first, long)
                    both = np.add.reduceat(held[flat[at]].astype(np.int64), first)
                held[flat[begin[i]:begin[i + 1]]] = False
                out[fit] = 100 * both >= percent * (size[i] + size[rest[fit]] - both)
                return out

            return _links(group, near)
        return _joined(map(linked, sorted_groups(batches, ["root", "part"])))

    return (rows.select("root", "part", "words", "text").repartition("root", "part")
            .sortWithinPartitions("root", "part", "words").mapInPandas(compared, "a long, b long"))


def groups_of_rows(docs: DataFrame, width: int, similarity: float, coordinates: int, folder: str) -> DataFrame:
    """doc_id, text_hash, n_shingles, words and component (equal for linked documents) of every row."""
    signed = stored_from_texts(signatures(docs, width, coordinates), f"{folder}/signatures")
    first = F.min(F.struct("doc_id", "text_hash", "signature"))
    nodes = stored(signed.where("words <> 0").groupBy("words").agg(first.alias("first")).select("words", "first.*"),
                   f"{folder}/nodes")
    threshold = collision_threshold(similarity, coordinates)
    clusters = connected_components(candidate_links(nodes, threshold, coordinates, folder), f"{folder}/clusters")
    links = stored_from_texts(confirmed_links(docs, nodes, clusters, width, similarity), f"{folder}/links")
    roots = connected_components(links, f"{folder}/components")
    return (signed.drop("signature").join(if_small(roots), F.col("words") == F.col("node"), "left")
            .withColumn("component", F.coalesce("root", "words")).drop("node", "root"))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8, coordinates: int = COORDINATES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents are linked when
    their sets of distinct ``width``-word shingles have a Jaccard similarity of at least
    ``similarity`` (whole percent), and ``component_id`` is the smallest doc_id that links lead to.
    A null text counts as empty; a text without words has no shingles and no links. Repeated rows
    are equal texts and are linked. An empty table gives an empty result.
    """
    grouped = groups_of_rows(docs, width, similarity, coordinates, scratch_folder(docs.sparkSession, "near-duplicates"))
    least = grouped.where("words <> 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return (grouped.join(least, "component", "left")
            .select("doc_id", "n_shingles", F.when(F.col("words") == 0, F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all columns, that stay when one of each group of linked documents is kept.

    The smallest doc_id stays; a null one comes last. Rows are told apart by doc_id and text together, so an
    unrelated document with the same doc_id stays. Of rows with equal doc_id and text, the smallest row stays.
    Texts without words all stay, and an empty table gives an empty result.
    """
    folder = scratch_folder(docs.sparkSession, "near-duplicates")
    rows = groups_of_rows(docs, width, similarity, COORDINATES, folder).where("words <> 0").groupBy("component", "doc_id", "text_hash").count()
    rows = stored(rows, f"{folder}/rows")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    best = rows.groupBy("component").agg(F.min(order).alias("best"), F.count("*").alias("n"))
    stays = order.eqNullSafe(F.col("best"))
    changed = (rows.join(best, "component").where(~stays | (F.col("count") > 1))
               .select(F.col("doc_id").alias("own_id"), "text_hash", stays.alias("stays")))
    changed = if_small(stored(changed, f"{folder}/changed"))
    own = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("own_id")) & (F.xxhash64(F.col("doc.text").cast("string")) == F.col("text_hash"))
    repeated = own.join(changed.where("stays"), same).groupBy("own_id", "text_hash").agg(F.min("doc").alias("doc"))
    return own.join(changed, same, "left_anti").unionByName(repeated.select("doc")).select("doc.*")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose 3-word shingle sets are at least 85 % alike."""
    return near_duplicates(read(spark, data_dir, "documents"), width=3, similarity=0.85)
