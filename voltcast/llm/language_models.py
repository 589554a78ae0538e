"""Cross-entropy difference: how much better a target model predicts a document than a background model.

Both are models of word pairs over the same vocabulary, every word of the corpus, with the same
smoothing. The background model counts every document, the target model those marked as target. Each
word of a document has a loss under either model, and the mean difference scores it: below zero the
document is more like the target than like the rest. A document's own words are left out of the
counts that judge it, as its rare words would otherwise favour the model that has seen them.

The counts grow with the corpus, so no task holds them all. Documents are stored in packages. A
package counts its own words and pairs and sends them, cut into ranges of their hashes, to the tasks
that add up a range; the sums come back in the same order, and the package judges its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import if_small, read, scratch_folder, settings, stored
from voltcast.llm.shingles import WordHasher, in_chunks, mix

#: How many observations the prediction from the word alone is worth beside that from the word before.
PRIOR = 20.0
#: Bytes of text in a package; a longer text stands alone.
PACKAGE_BYTES = 4 << 20
#: Bytes of text whose words and pairs one task adds up.
RANGE_BYTES = 1 << 24
#: Bits of a hash beyond those that name its range: about one in 100,000 shares its hash with another.
HASH_BITS = 41

_WORD, _PAIR, _BEFORE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xA0761D6478BD642F))
_ONE = np.uint64(1)
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, all first bytes before all second ones, which compress well where most numbers are small."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """What ``packed`` was given."""
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def packages(docs: DataFrame, size: int = PACKAGE_BYTES) -> DataFrame:
    """``docs`` (doc_id, target, text) as rows of many documents each: doc_ids, targets, texts, n_bytes."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def package() -> pa.RecordBatch:
            columns = [pa.array([[row[i] for row in held]]) for i in range(3)]
            kinds = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([*(c.cast(k) for c, k in zip(columns, kinds)), pa.array([total])],
                                              names=["doc_ids", "targets", "texts", "n_bytes"])

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "target", "text"))):
                if held and total + len(row[2]) > size:
                    yield package()
                    held, total = [], 0
                held.append(row)
                total += len(row[2])
        if held:
            yield package()

    return docs.mapInArrow(gathered, "doc_ids array<long>, targets array<boolean>, texts array<binary>, n_bytes long")


class Package:
    """Words and pairs of the documents in a package, as places in the sorted list ``grams`` of their hashes.

    A boundary stands before the first and after the last word of a text. It is predicted like a word. Words have
    even hashes, pairs odd ones.
    """

    def __init__(self, texts: list[bytes], targets: list[bool], hasher: WordHasher, bits: int) -> None:
        words, sizes = [], []
        for first, last in in_chunks(texts):
            found, at = hasher.words(texts[first:last])
            sizes.append(np.diff(at))
            words.append(np.insert(found, at[1:][sizes[-1] > 0], 0))
        n_words, said = np.concatenate(sizes), np.concatenate(words)
        self.lengths = n_words + (n_words > 0)
        self.doc = np.repeat(np.arange(len(texts)), self.lengths)
        self.target = np.array(targets, dtype=bool)
        low = np.uint64(64 - bits)
        single = mix(said * _WORD + _ONE) >> low & ~_ONE
        pair = mix(np.roll(said, 1) * _BEFORE + said * _PAIR) >> low | _ONE
        self.grams, places, self.n = np.unique(np.concatenate([single, pair]), return_inverse=True, return_counts=True)
        self.single, self.pair = places[:len(said)], places[len(said):]
        self.n_target = np.bincount(places, np.tile(self.target[self.doc], 2), len(self.grams))

    def own(self, places: np.ndarray) -> np.ndarray:
        """How often each word's document has the same word or pair."""
        _, at, n = np.unique(self.doc * len(self.grams) + places, return_inverse=True, return_counts=True)
        return n[at]

    def losses(self, counts: np.ndarray, total: float, vocabulary: int, seen: np.ndarray) -> np.ndarray:
        """Mean loss per document under a model with these counts, which has ``seen`` some of the documents."""
        mine, said = seen[self.doc], self.own(self.single)
        single = counts[self.single] - said * mine
        before = np.roll(counts[self.single], 1) - np.roll(said, 1) * mine
        pair = counts[self.pair] - self.own(self.pair) * mine
        alone = (single + 1) / (total - self.lengths[self.doc] * mine + vocabulary)
        chance = (pair + PRIOR * alone) / (before + PRIOR)
        return np.bincount(self.doc, -np.log(chance), len(self.lengths)) / np.maximum(self.lengths, 1)


def _added(table: pa.Table) -> pa.Table:
    """Counts of one range over all packages, for each package in the order of its own list.

    ``totals`` are the range's different words, and how often they come in all documents and in target documents.
    """
    grams = [np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in table["grams"]]
    different, places = np.unique(np.concatenate(grams), return_inverse=True)
    ends = np.cumsum([len(x) for x in grams])[:-1]
    words = different % 2 == 0
    sums, totals = [], [int(words.sum())]
    for name in ("n", "n_target"):
        total = np.bincount(places, np.concatenate([unpacked(x.as_py()) for x in table[name]]))
        totals.append(int(total[words].sum()))
        sums.append(pa.array([packed(x) for x in np.split(total[places], ends)], pa.binary()))
    return pa.table([table["package"], table["range"], *sums, pa.array([totals] * len(grams), pa.list_(pa.int64()))],
                    names=["package", "range", "n", "n_target", "totals"])


def loss_differences(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """doc_id, n_words, target_loss, background_loss, score (their difference), the last three by word.

    ``targets`` lists the doc_id of target documents. Null texts count as empty; texts without words have losses and a
    score of 0. Repeated rows are counted and scored as often as they come. Without any target document the target
    model knows nothing and predicts all words alike. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "language-models")
    marked = if_small(targets.select("doc_id").dropna().distinct().withColumn("target", F.lit(True)))
    rows = docs.select("doc_id", "text").join(marked, "doc_id", "left").select(
        F.col("doc_id").cast("long"), F.coalesce("target", F.lit(False)).alias("target"),
        F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "utf-8").alias("text"))
    with settings(spark, {_BATCH: "1000"}):
        # Rows are large, so the writer has to look at its memory after each of them.
        (packages(rows).withColumn("package", F.monotonically_increasing_id())
         .write.option("parquet.page.size.row.check.min", "1").parquet(f"{folder}/packages"))
    held = spark.read.parquet(f"{folder}/packages")
    ranges = max(0, int(held.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0] - 1) // RANGE_BYTES).bit_length()
    bits = min(64, HASH_BITS + ranges)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for number, texts, marks in zip(*(batch[c] for c in ("package", "texts", "targets"))):
                own = Package(texts.as_py(), marks.as_py(), hasher, bits)
                part = (own.grams >> np.uint64(bits - ranges)).astype(np.int64) if ranges else np.zeros(len(own.grams), np.int64)
                names, first = np.unique(part, return_index=True)
                cut = [np.split(x, first[1:]) for x in (own.grams, own.n, own.n_target)] if len(names) else [[]] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number.as_py()] * len(names), pa.int64()), pa.array(names, pa.int64()),
                     pa.array([packed(np.diff(x, prepend=np.uint64(0))) for x in cut[0]], pa.binary()),
                     *(pa.array([packed(x) for x in c], pa.binary()) for c in cut[1:])],
                    names=["package", "range", "grams", "n", "n_target"])

    def judged(package: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for texts, marks, ids in zip(*(package[c].to_pylist() for c in ("texts", "targets", "doc_ids"))):
            own = Package(texts, marks, WordHasher(), bits)
            answers = answers.sort_by("range")
            counts = [np.concatenate([np.zeros(0), *(unpacked(x.as_py()) for x in answers[c])]) for c in ("n_target", "n")]
            target, background = (own.losses(c, n, vocabulary, seen) for c, n, seen in zip(
                counts, (target_total, total), (own.target, np.ones(len(ids), dtype=bool))))
            out.append(pa.table({"doc_id": pa.array(ids, pa.int64()), "n_words": np.maximum(own.lengths - 1, 0), "target_loss": target,
                                 "background_loss": background, "score": target - background}))
        return pa.concat_tables(out) if out else _RESULT.empty_table()

    with settings(spark, {_BATCH: "1"}):
        asking = held.select("package", "texts", "targets").mapInArrow(
            asked, "package long, range long, grams binary, n binary, n_target binary")
        sums = asking.groupBy("range").applyInArrow(_added, "package long, range long, n binary, n_target binary, totals array<long>")
        sums = stored(sums, f"{folder}/sums")
        each = sums.groupBy("range").agg(F.first("totals").alias("of"))
        vocabulary, total, target_total = each.agg(*[F.coalesce(F.sum(F.col("of")[i]), F.lit(0)) for i in range(3)]).first()
        return stored(held.groupBy("package").cogroup(sums.groupBy("package")).applyInArrow(judged, _SCHEMA), f"{folder}/scores")


_SCHEMA = "doc_id long, n_words long, target_loss double, background_loss double, score double"
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), *((c, pa.float64()) for c in ("target_loss", "background_loss", "score"))])


def run_loss_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of texts labelled good and harmless against one of all texts."""
    good = read(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return loss_differences(read(spark, data_dir, "documents"), good)
