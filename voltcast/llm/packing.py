"""Packing of tokenised documents into training sequences of a fixed length: minimum bin slack.

Only lengths matter for packing, and there are no more different lengths than a sequence has
tokens. So the fullest combination is looked for in a table of lengths and how many pieces have
each. Every combination is used as often as the table allows before the next one is looked for,
which makes this step as small for billions of pieces as for thousands. Spark then numbers the
pieces of each length and joins them with the places that the combinations give to that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.llm.common import read, scratch_folder, stored_from_texts

#: Tokens in a sequence, and the token that ends a document.
CAPACITY, END = 2048, 0
#: Words whose tokens a Python worker remembers, and pieces numbered by one task.
WORDS_KEPT, NUMBERED_AT_ONCE = 400_000, 20_000


class LetterForms(dict):
    """How a tokenizer writes single letters for its model, by code point; others than letters become a space."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def parts(self, text: str) -> list[str]:
        """What the tokenizer's model gets to see of a text."""
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def __missing__(self, code: int) -> str:
        parts = self.parts(f"a{chr(code)}a")
        inside = len(parts) == 1 and len(parts[0]) > 2 and parts[0][0] == parts[0][-1] == "a"
        self[code] = parts[0][1:-1] if inside else " "
        return self[code]


class WordTokens(dict):
    """Token ids of words as little-endian unsigned 32-bit numbers, remembered for the first words met.

    Words of letters alone go straight to the tokenizer's model, which takes less than half the time.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model, self.forms = tokenizer, tokenizer.model, LetterForms(tokenizer)
        self.marks = {mark for mark in ".,;:!?" if self.forms.parts(f"a{mark}") == ["a", mark]}

    def __missing__(self, word: str) -> bytes:
        form = word.translate(self.forms)
        if len(word) > 1 and word[-1] in self.marks and form[-2] != " ":
            ids = self[word[:-1]] + self[word[-1]]
        else:
            plain = form and " " not in form and is_normalized("NFC", word)
            found = ([token.id for token in self.model.tokenize(form)] if plain
                     else self.tokenizer.encode(word, add_special_tokens=False).ids)
            ids = np.array(found, dtype="<u4").tobytes()
        if len(self) < WORDS_KEPT:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        """Ids of a whole text, whose spaces and line feeds part words and have no tokens."""
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


@lru_cache(maxsize=1)
def word_tokens(model: str) -> WordTokens:
    """The words of a tokenizer, given as JSON; a Python worker keeps them from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordTokens(Tokenizer.from_str(model))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, ids: each document's tokens and the end token, in pieces.

    Only documents longer than ``capacity`` have more than one piece. ``ids`` holds little-endian
    unsigned 32-bit numbers. A null text is empty and has the end token alone. The tokenizer must
    normalise to NFC and drop white space, as then a text's tokens are those of its words.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    end = np.array([END], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(model.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = words.text(text or "") + end
                    rows += [(doc_id, i, i * capacity, ids[at:at + 4 * capacity])
                             for i, at in enumerate(range(0, len(ids), 4 * capacity))]
                names, pieces, starts, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, and how often each, that fill ``room`` best; ``counts`` tells how many there are.

    Bit n of ``reach`` is set when some of the lengths looked at so far add up to n.
    """
    reach, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            before, reach = reach, (reach | reach << times * length) & ((2 << room) - 1)
            steps.append((length, times, before))
            left, times = left - times, times * 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= times * length
            used[length] = used.get(length, 0) + times
    return used


def combinations(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations of lengths and how many sequences are filled with each, until no piece is left.

    Each holds the longest piece left, with the fullest combination beside it.
    """
    counts = dict(counts)
    while counts:
        longest = max(counts)
        rest = {k: n for k, n in ((k, n - (k == longest)) for k, n in counts.items()) if n}
        used = fullest(rest, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[k] // n for k, n in used.items())
        for k, n in used.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]
        yield used, times


def places(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """length, first and end of a range of piece numbers, pieces a sequence, first sequence, first offset."""
    given, sequence = dict.fromkeys(counts, 0), 0
    for used, times in combinations(counts, capacity):
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            yield length, given[length], given[length] + n * times, n, sequence, offset
            given[length] += n * times
            offset += n * length
        sequence += times


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored ``pieces``, which have doc_id, piece and length."""
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = max(1, sum(lengths.values()) // NUMBERED_AT_ONCE)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (grouped.groupBy("length", "part").count()
             .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    numbered = grouped.withColumn("own", own).join(first, ["length", "part"]).withColumn("number", F.col("first") + F.col("own") - 1)
    table = pieces.sparkSession.createDataFrame(
        list(places(lengths, capacity)), "length long, low long, high long, each long, sequence long, at long")
    found = numbered.join(F.broadcast(table), "length").where("number >= low AND number < high")
    return (found.withColumn("sequence_id", F.expr("sequence + (number - low) DIV each"))
            .withColumn("offset", F.expr("at + (number - low) % each * length")).select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Places of all documents in sequences: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Repeated rows are packed as often as they come, and an empty table gives an empty result.
    ``ids_crc32`` is the unsigned CRC-32 of the piece's ids, by which a loader can check them.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(stored_from_texts(pieces, f"{scratch_folder(docs.sparkSession, 'packing')}/pieces"), capacity)


def run_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with the tokenizer in the folder that TOKENIZER_DIR names."""
    return packed_documents(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
