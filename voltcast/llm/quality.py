"""Text quality by nearest labelled neighbours in a latent semantic space.

A text is described by how often runs of three character classes occur in it, and by how often it
repeats words. Weighted by rarity, the descriptions of a bounded sample of labelled texts span a
latent space. The sample's vectors are broadcast; every document is compared with all of them by
exact cosine products, block by block, and its closest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read
from voltcast.llm.shingles import WordHasher, in_chunks

#: Labelled texts that the model is fitted on at most, latent dimensions, and neighbours that vote.
SAMPLE, DIMENSIONS, NEIGHBOURS = 4000, 24, 15

#: Characters with a class of their own; lower case, upper case, digits, other signs and bytes
#: outside ASCII have one class each.
_OWN = " \n.,!?|\"'()-:;#*$%&=/@_+"
_CLASS = np.full(256, 3, dtype=np.int32)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 4
_CLASS[np.frombuffer(_OWN.encode(), dtype=np.uint8)] = np.arange(5, 5 + len(_OWN))
_N = 5 + len(_OWN)
#: Runs of three classes, then: repeats of the word before (also some, and many), words seen before, few words.
TERMS = _N**3 + 5


def described(texts: list[bytes], hasher: WordHasher) -> Iterator[np.ndarray]:
    """Term frequencies of each text, per thousand characters or words; empty texts have none."""
    for first, last in in_chunks(texts):
        words, at = hasher.words(texts[first:last])
        for text, a, b in zip(texts[first:last], at[:-1], at[1:]):
            out = np.zeros(TERMS, dtype=np.float32)
            if text:
                kind = _CLASS[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
                runs = (kind[:-2] * _N + kind[1:-1]) * _N + kind[2:]
                out[:_N**3] = np.bincount(runs, minlength=_N**3) * (1000 / len(runs))
            if b > a:
                own = words[a:b]
                again = np.count_nonzero(own[1:] == own[:-1]) / len(own)
                out[_N**3:] = (1000 * again, 1000 * (again > 0.05), 1000 * (again > 0.2),
                               1000 * (1 - len(np.unique(own)) / len(own)) * 30 / (30 + len(own)), 1000 / (1 + len(own)))
            yield out


@dataclass
class Neighbours:
    """Latent vectors of labelled texts, and what leads from a description to its vector."""

    terms: np.ndarray
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def fit(found: np.ndarray, terms: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> "Neighbours":
        """``found`` has a row for each labelled text and a column for each of ``terms``."""
        weights = np.log((1 + len(found)) / (1 + (found > 0).sum(axis=0))) + 0.2
        model = Neighbours(terms, weights.astype(np.float32), np.empty(0), np.empty(0), labels.astype(np.float32))
        weighted = model.weighted(found)
        model.axes = np.linalg.eigh(weighted.T @ weighted)[1][:, ::-1][:, :dimensions].astype(np.float32)
        model.vectors = model.placed(found)
        return model

    def weighted(self, found: np.ndarray) -> np.ndarray:
        return np.log1p(found) * self.weights

    def placed(self, found: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; texts without terms have a zero vector."""
        vectors = self.weighted(found) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, found: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among the closest neighbours, each weighted by its similarity."""
        alike = self.placed(found) @ self.vectors.T
        k = min(neighbours, alike.shape[1])
        best = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        close = np.take_along_axis(alike, best, axis=1)
        power = np.exp(20 * (close - close.max(axis=1, keepdims=True)))
        return (power * self.labels[best]).sum(axis=1) / power.sum(axis=1)


def fitted(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Neighbours | None:
    """Fit on at most ``sample`` labelled texts, chosen by a hash of their doc_id; None without any.

    ``labels`` has doc_id and label, 0 or 1; rows with a null are left out.
    """
    chosen = (labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def described_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            terms, amounts = [], []
            for out in described([x or b"" for x in batch["text"].cast(pa.binary()).to_pylist()], hasher):
                at = np.flatnonzero(out).astype(np.int32)
                terms.append(at.tobytes())
                amounts.append(out[at].tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(terms, pa.binary()),
                                              pa.array(amounts, pa.binary())], names=["doc_id", "label", "terms", "amounts"])

    found = (rows.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), F.col("text").cast("string"))
             .mapInArrow(described_rows, "doc_id long, label int, terms binary, amounts binary")
             .orderBy("doc_id", "terms", "amounts").limit(sample).collect())
    if not found:
        return None
    seen = np.bincount(np.concatenate([np.frombuffer(row["terms"], dtype=np.int32) for row in found]), minlength=TERMS)
    terms = np.flatnonzero(seen >= min(3, len(found)))
    table, full = np.zeros((len(found), len(terms)), dtype=np.float32), np.zeros(TERMS, dtype=np.float32)
    for row, into in zip(found, table):
        full[:] = 0
        full[np.frombuffer(row["terms"], dtype=np.int32)] = np.frombuffer(row["amounts"], dtype=np.float32)
        into[:] = full[terms]
    return Neighbours.fit(table, terms, np.array([row["label"] for row in found]))


def scored(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """All rows and columns of ``docs`` and quality, from 0 to 1: the higher, the likelier is label 1.

    A null text counts as empty and is scored like an empty one. Without any labelled text every
    score is 0.5. Repeated rows are scored alike, and an empty table gives an empty result.
    A column of ``docs`` that is named quality already is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(fitted(docs, labels, sample))

    def judged(batches: Iterator[tuple[pd.Series]]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for column in batches:
            texts, out = [(x or "").encode() for x in column], np.full(len(column), 0.5)
            for first in range(0, len(texts), 256) if model.value else ():
                found = np.stack([x[model.value.terms] for x in described(texts[first:first + 256], hasher)])
                out[first:first + 256] = model.value.scores(found)
            yield pd.Series(np.clip(out, 0, 1))

    return docs.withColumn("quality", F.pandas_udf(judged, "double")(F.col("text").cast("string")))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt without the third of the labels that is held out by doc_id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    found = scored(read(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("quality").alias("score"),
                        (F.col("quality") >= 0.5).cast("int").alias("predicted"))
