"""Near duplicates by SimHash fingerprints of 64 bits, found with keys from the binary Golay code.

A fingerprint is cut into three segments. If two fingerprints differ in at most three bits, two of the
segments differ in at most one bit each. The Golay code makes such segments meet: every word of 23 bits
lies within three bits of exactly one codeword, and of two words one bit apart, one lies within three
bits and the other within four bits of a common codeword. So each fingerprint is posted under the closest
codewords of every two segments, and once more under all codewords within four bits. Fingerprints that
meet under a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import block_pairs, connected_components, if_small, read, scratch_folder, stored, stored_from_texts
from voltcast.llm.near_duplicates import spanning_links

#: Bits that linked fingerprints may differ in at most; the three segments are made for this number.
DISTANCE = 3
#: First bit and width of each segment.
SEGMENTS = [(0, 22), (22, 21), (43, 21)]
#: Fingerprints under one key that a task compares at a time, and those that it compares place by place.
BLOCK, SMALL = 20_000, 48
#: Shingle hashes whose bits are counted at a time.
COUNTED = 1 << 16

#: Generator polynomial of the binary Golay code of length 23.
_GENERATOR = 0b110001110101


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words after division by the generator; codewords have 0."""
    out = words.astype(np.int64)
    for bit in range(22, 10, -1):
        out = np.where(out >> bit & 1, out ^ (_GENERATOR << (bit - 11)), out)
    return out


def _errors(weight: int) -> np.ndarray:
    return np.array([sum(1 << i for i in bits) for bits in combinations(range(23), weight)], dtype=np.int64)


class Golay:
    """Codewords near 23-bit words, named by their 12 leading bits."""

    def __init__(self) -> None:
        self.high, self.low = _remainder(np.arange(1 << 12) << 11), np.arange(1 << 11)
        self.closest = np.zeros(1 << 11, dtype=np.int64)
        for weight in (1, 2, 3):
            errors = _errors(weight)
            self.closest[_remainder(errors)] = errors
        far = _errors(4)
        rest = _remainder(far)
        order = np.argsort(rest, kind="stable")
        groups, first = np.unique(rest[order], return_index=True)
        self.further = np.full((1 << 11, 5), -1, dtype=np.int64)
        for k in range(5):
            self.further[groups, k] = far[order][first + k]

    def remainders(self, words: np.ndarray) -> np.ndarray:
        return self.high[words >> 11] ^ (words & 0x7FF)

    def nearest(self, words: np.ndarray) -> np.ndarray:
        """The one codeword within three bits."""
        return (words ^ self.closest[self.remainders(words)]) >> 11

    def near(self, words: np.ndarray) -> np.ndarray:
        """Six columns: the codeword within three bits, then those at four bits, or -1."""
        further = self.further[self.remainders(words)]
        return np.column_stack([self.nearest(words), np.where(further < 0, -1, (words[:, None] ^ further) >> 11)])


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 for a text without words.

    A bit is set when it is set in more than half of the shingles' XXH64 hashes (seed 42).
    """
    words = text.lower().split()
    joined = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(end[:-1] + 1).tolist()]
    n = max(1, len(words) - width + 1) if words else 0
    ends = end[min(width, len(words)) - 1:].tolist() if n else []
    set_bits = np.zeros(64, dtype=np.int64)
    for first in range(0, n, COUNTED):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[first:first + COUNTED], ends[first:first + COUNTED])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and fingerprint, a long that holds the 64 bits."""
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", width) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(computed, "doc_id long, fingerprint long")


def _keys(prints: np.ndarray, code: Golay) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints, whether each is asked for (1) or only offered (0), and whose key it is.

    Asked keys hold the nearest codewords of two segments, offered ones also those further away.
    """
    parts = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [code.near(part) for part in parts]
    keys, asked, owners = [], [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        both = (near[i][:, :, None] << 12 | near[j][:, None, :]).reshape(len(prints), -1)
        real = ((near[i] >= 0)[:, :, None] & (near[j] >= 0)[:, None, :]).reshape(len(prints), -1)
        # Of two neighbours with different first codewords, the one with the smaller one offers itself to the other.
        real &= np.repeat((near[i] >= near[i][:, :1]), near[j].shape[1], axis=1)
        owner, column = real.nonzero()
        keys.append(both[owner, column] | pair << 24)
        asked.append(column == 0)
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(asked), np.concatenate(owners)


def postings(nodes: DataFrame) -> DataFrame:
    """key, later (0 for keys that are asked for, 1 for those only offered), fingerprint."""
    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Golay()
        for batch in batches:
            all_prints = batch["fingerprint"].to_numpy().view(np.uint64)
            for first in range(0, len(all_prints), 2000):
                prints = all_prints[first:first + 2000]
                keys, asked, owners = _keys(prints, code)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.astype(np.int32)), pa.array((~asked).astype(np.int8)), pa.array(prints[owners].view(np.int64))],
                    names=["key", "later", "fingerprint"])

    return nodes.select("fingerprint").mapInArrow(posted, "key int, later byte, fingerprint long")


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= DISTANCE


def linked(groups: np.ndarray, later: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between close fingerprints of equal group; rows are sorted by group and then ``later``.

    In small groups, fingerprints that are asked for are compared with all after them. Large ones are
    searched link by link, without comparing fingerprints that already hang together.
    """
    edge = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]])) if len(groups) else np.zeros(1, dtype=int)
    size = np.diff(edge)
    a, b = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
    left = np.repeat(np.where(size <= SMALL, edge[1:], 0), size) - np.arange(len(groups)) - 1
    rows = np.flatnonzero((left > 0) & (later == 0))
    for step in range(1, SMALL):
        rows = rows[left[rows] >= step]
        if not len(rows):
            break
        hit = rows[_close(prints[rows], prints[rows + step])]
        a.append(prints[hit])
        b.append(prints[hit + step])
    for at in np.flatnonzero(size > SMALL):
        group = np.unique(prints[edge[at]:edge[at + 1]])
        for i, j in spanning_links(lambda i, rest: _close(group[rest], group[i]), len(group)):
            a.append(group[i:i + 1])
            b.append(group[j:j + 1])
    return np.concatenate(a), np.concatenate(b)


def close_pairs(nodes: DataFrame, folder: str) -> DataFrame:
    """a, b: links that tie together all fingerprints that lead to each other in steps of few bits.

    Keys with very many fingerprints are cut into blocks of which every two meet in one task.
    """
    posted = stored(postings(nodes), f"{folder}/postings")
    large = posted.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    large = stored(large, f"{folder}/large")
    parts = posted.join(if_small(large), "key", "left").select(
        "key", F.explode(block_pairs(F.col("fingerprint"), F.coalesce("size", F.lit(1)), BLOCK)).alias("part"), "later", "fingerprint")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def found(whole: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            key, part, later, prints = (np.concatenate(x) for x in zip(*whole))
            change = np.concatenate([[False], (key[1:] != key[:-1]) | (part[1:] != part[:-1])])
            a, b = linked(np.cumsum(change), later, prints.view(np.uint64))
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            now = tuple(batch[name].to_numpy() for name in ("key", "part", "later", "fingerprint"))
            last = np.flatnonzero((now[0] != now[0][-1]) | (now[1] != now[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if cut or held and (held[-1][0][-1], held[-1][1][-1]) != (now[0][0], now[1][0]):
                yield found([*held, tuple(x[:cut] for x in now)])
                held = []
            held.append(tuple(x[cut:] for x in now))
        if held:
            yield found(held)

    return (parts.repartition("key", "part").sortWithinPartitions("key", "part", "later")
            .mapInArrow(compared, "a long, b long"))


def similar_documents(docs: DataFrame, width: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    ``docs`` needs doc_id and text; other columns are ignored. Documents are linked when their
    fingerprints differ in at most three bits, and ``component_id`` is the smallest doc_id that links
    lead to. A null text counts as empty. Texts without words have the fingerprint zero and are linked
    like any other, and so are repeated rows. An empty table gives an empty result.
    """
    folder = scratch_folder(docs.sparkSession, "fingerprints")
    own = stored_from_texts(fingerprints(docs, width), f"{folder}/documents")
    nodes = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/nodes")
    roots = stored(connected_components(close_pairs(nodes, folder), f"{folder}/components"), f"{folder}/roots")
    grouped = (nodes.join(if_small(roots), F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    grouped = stored(grouped, f"{folder}/grouped")
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "root").select("fingerprint", "component_id")
    return (own.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose fingerprints differ in at most three bits."""
    return similar_documents(read(spark, data_dir, "documents"))
