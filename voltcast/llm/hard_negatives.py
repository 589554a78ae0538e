"""Hard negatives for contrastive training: rows of another label that are close, but not too close.

For each anchor, its closest rows of the same label are the positives. A positive asks for the best
rows of other labels whose scores lie in a window below its own score. The windows of an anchor overlap,
but their upper limits cut the scores into slots that don't. So every task keeps only the best rows of
each slot, and so do the merged results of all tasks. A positive's answer is then read off the slots from
its own limit downwards.

Anchors are sent to the tasks in blocks of bounded size, and candidates are read where they lie: only the
few best rows of each slot are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast.llm.common import against_all, one_row_each, scratch_folder, stored, vectors_of

#: Scores computed at a time.
SCORES = 1 << 21
#: Scores must stay below this, so that sums of products are exact.
EXACT = 2**53
_BEST = "anchor_id long, slot int, vec_id long, score long"


class SlotTops:
    """The ``k`` best rows of every anchor in every slot, among the candidates seen so far.

    ``limits`` has one row for each anchor: falling score limits, of which each two neighbours bound a
    slot. A slot holds scores up to its upper limit and above its lower one.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: np.ndarray, k: int, same_label: bool) -> None:
        self.ids, self.labels, self.vectors, self.limits, self.k, self.same = ids, labels, vectors, limits, k, same_label
        self.floor = limits[:, 1:].copy()
        self.tops = np.zeros((0, 4), dtype=np.int64)
        self.step = 32

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take candidates in, a few at first, as nearly all of them are among the best so far."""
        first = 0
        while first < len(ids):
            last = first + self.step
            self._score(ids[first:last], labels[first:last], vectors[first:last])
            first, self.step = last, max(32, min(2 * self.step, SCORES // max(1, len(self.ids))))

    def _score(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors @ vectors.T
        fits = (self.labels[:, None] == labels) if self.same else (self.labels[:, None] != labels)
        fits &= self.ids[:, None] != ids
        found = [self.tops]
        for slot in range(self.floor.shape[1]):
            row, column = np.nonzero(fits & (scores <= self.limits[:, slot, None]) & (scores > self.floor[:, slot, None]))
            found.append(np.column_stack([row, np.full(len(row), slot), ids[column], scores[row, column].astype(np.int64)]))
        if sum(map(len, found[1:])):
            self._keep(np.concatenate(found))

    def _keep(self, rows: np.ndarray) -> None:
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 3], rows[:, 1], rows[:, 0]))]
        begin = np.flatnonzero(np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]))
        place = np.arange(len(rows)) - np.repeat(begin, np.diff([*begin, len(rows)]))
        last = rows[place == self.k - 1]
        # From now on a row must reach the last one kept; an equal score may still win by its id.
        self.floor[last[:, 0], last[:, 1]] = np.maximum(self.floor[last[:, 0], last[:, 1]], last[:, 3] - 1)
        self.tops = rows[place < self.k]


def best_by_slot(anchors: DataFrame, candidates: DataFrame, k: int, same_label: bool, folder: str) -> DataFrame:
    """anchor_id, slot, vec_id, score: the ``k`` best candidates of every slot of every anchor.

    ``anchors`` has vec_id, label, vector and limits, as SlotTops takes them.
    """
    def scored(block: pa.Table, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, limits = (block[name].combine_chunks() for name in ("vec_id", "label", "vector", "limits"))
        tops = SlotTops(ids.to_numpy(), labels.to_numpy(), vectors_of(vectors, width),
                        vectors_of(limits, len(limits[0]) if len(limits) else 2), k, same_label)
        for batch in batches:
            tops.add(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), vectors_of(batch["vector"], width))
        anchor, slot, found, scores = tops.tops.T
        yield pa.RecordBatch.from_arrays([pa.array(tops.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(found), pa.array(scores)],
                                         names=["anchor_id", "slot", "vec_id", "score"])

    found = against_all(anchors, candidates.select("vec_id", "label", "vector"), folder, _BEST, scored)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and vector, an array of whole numbers; other columns are ignored, and rows
    with a null in any of the three take no part. ``is_anchor`` tells anchors by their vec_id or label. Of rows
    with one vec_id, the one of the smallest label and then vector counts. An anchor's positives are the ``positives`` rows of
    its label with the highest inner product. For each of them the ``negatives`` best rows of other labels
    are returned whose scores are ``low`` to ``high`` percent of the positive's. Ties go to the smaller
    vec_id. Where fewer rows fit, all are returned; anchors without positives, and positives without a
    fitting row, have none. An empty table gives an empty result. Inner products must stay below 2^53.
    """
    folder = scratch_folder(vectors.sparkSession, "hard-negatives")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector")
    table = stored(one_row_each(rows.where("label IS NOT NULL AND vector IS NOT NULL"), "vec_id", "label", "vector")
                   .withColumn("is_anchor", is_anchor), f"{folder}/vectors")
    longest = table.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0]
    if (longest or 0) >= EXACT:
        raise ValueError("the vectors are too long for exact scores; scale them down")
    anchors = stored(table.where("is_anchor").drop("is_anchor"), f"{folder}/anchors")
    everything = F.array(F.lit(EXACT), F.lit(-EXACT))
    closest = stored(best_by_slot(anchors.withColumn("limits", everything), table, positives, True, f"{folder}/same-label")
                     .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), f"{folder}/positives")

    # Windows of scores below zero are empty, as their lower end lies above the upper one.
    asked = (closest.where("positive_score >= 0")
             .withColumns({"upper": F.expr(f"positive_score * {high} DIV 100"), "lower": F.expr(f"(positive_score * {low} + 99) DIV 100")}))
    limits = asked.groupBy("anchor_id").agg(F.reverse(F.array_sort(F.collect_set("upper"))).alias("uppers"), F.min("lower").alias("lowest"))
    floor = F.least(F.col("lowest") - 1, F.element_at("uppers", -1))
    slots = F.concat("uppers", F.array_repeat(floor, positives + 1 - F.size("uppers")))
    windows = anchors.join(limits, anchors["vec_id"] == limits["anchor_id"]).select("vec_id", "label", "vector", slots.alias("limits"), "uppers")
    windows = stored(windows, f"{folder}/windows")
    tops = best_by_slot(windows.drop("uppers"), table, negatives, False, f"{folder}/other-labels")

    # Slots are disjoint, so their rows in falling order are the merged slots, and a window begins at its own slot.
    falling = F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "vec_id")))
    merged = tops.groupBy("anchor_id").agg(falling.alias("tops"))
    own_slot = F.array_position("uppers", F.col("upper")) - 1
    first = F.slice(F.filter("tops", lambda x: x["slot"] >= F.col("own_slot")), 1, negatives)
    return (asked.join(windows.select(F.col("vec_id").alias("anchor_id"), "uppers"), "anchor_id").join(merged, "anchor_id")
            .withColumn("own_slot", own_slot)
            .select("anchor_id", "positive_id", "positive_score", "lower", F.posexplode(first).alias("place", "found"))
            .where(-F.col("found.below") >= F.col("lower"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("found.vec_id").alias("negative_id"),
                    "positive_score", (-F.col("found.below")).alias("negative_score")))
