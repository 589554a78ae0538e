"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and returns a table, which is written and read again for
the next stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from voltcast.llm.common import if_small, read, scratch_folder, stored

#: Documents below this quality go: the classifier calls them poor.
LEAST_QUALITY = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that their closest labelled neighbours call poor."""
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    texts = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    return quality.scored(texts, labels).where(F.col("quality") >= LEAST_QUALITY).select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_duplicates.without_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles are at least 80 % alike."""
    return near_duplicates.without_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of languages that are short of their target weight; every document stays."""
    rates = mixing.by_language(docs, low=1.0).where("copies > 1").select("doc_id", "text_hash", "copies").distinct()
    rates = if_small(stored(rates, f"{scratch_folder(spark, 'corpus')}/rates"))
    own = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash"))
    times = F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))
    return own.join(rates, same, "left").select("doc", F.explode(times)).select("doc.*")


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mix by target weights", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the tables between them lie below the shared checkpoint folder."""
    docs, folder = read(spark, data_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
