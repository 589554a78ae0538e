"""Spelling variants: frequent words that differ in one letter, grouped under the most common form.

Two words with one edit between them are found by asymmetric chunks. The shorter word is cut into two
halves, of which one edit leaves at least one whole. The other word offers all its pieces that could be
such a half: at the same place or, if it is longer, one place later. Words that share a piece at a fitting
place are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.llm.common import scratch_folder, stored

#: What counts as a word in running text.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def runs_of_letters(docs: DataFrame) -> DataFrame:
    """doc_id and word: every run of letters of every text, with A-Z lower-cased; a null text has none."""
    text = F.translate(F.col("text").cast("string"), _UPPER, _LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """word and n, how often it occurs, for all words that are long and frequent enough."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _piece(size: Column, place: int | Column, start: Column, length: Column) -> Column:
    """Key of a piece of a word: length of the halved word, which half, and the letters."""
    return F.struct(size.alias("size"), F.lit(place).alias("half"), F.substring("word", start + 1, length).alias("letters"))


def near_words(words: DataFrame) -> DataFrame:
    """word, near: all pairs of different words, in both directions, with exactly one letter inserted, deleted or replaced.

    ``words`` has word (distinct, not null), of two letters or more.
    """
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    halves = words.select("word", F.explode(F.array(_piece(size, 0, F.lit(0), half), _piece(size, 1, half, size - half))).alias("piece"))
    shorter = F.floor((size - 1) / 2).cast("int")
    offered = [_piece(size, 0, F.lit(0), half), _piece(size, 1, half, size - half)]
    for shift in (0, 1):
        offered += [_piece(size - 1, 0, F.lit(shift), shorter), _piece(size - 1, 1, shorter + shift, size - 1 - shorter)]
    pieces = words.select(F.col("word").alias("near"), F.explode(F.array_distinct(F.array(*offered))).alias("piece"))
    met = halves.join(pieces, "piece").where(
        ((F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
    pairs = met.select("word", "near").distinct()
    both = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def spelling_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near, form_n: one row per word.

    ``words`` has word and n; the counts of a repeated word add up. A word's ``form`` is the most frequent
    word one letter away, the first in code-point order among equals, if it is at least ``times`` (more than
    1) as frequent; otherwise null. ``root`` is where forms lead to in the end, the word itself without a
    form. Rows without a word are left out, other columns are ignored, and an empty table gives an empty result.
    """
    folder = scratch_folder(words.sparkSession, "spelling")
    words = stored(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), f"{folder}/words")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best"))
    common = -F.col("best.fewer") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.fewer")).alias("form_n")), f"{folder}/found")

    # Every round doubles the way that a root looks ahead. Forms are ever more frequent, so no way is a circle.
    ways, step = stored(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), f"{folder}/roots"), 0
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if ways.join(on, "root", "left_semi").isEmpty():
            break
        step += 1
        ways = stored(ways.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"{folder}/roots-{step}")
    return (found.join(ways, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
