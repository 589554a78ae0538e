"""Close fingerprints, hard negatives and spelling variants against brute force; all rows are made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.test_corpus_operators import odd_rows, words
from voltcast.llm import fingerprints, hard_negatives, spelling, top_matches


def plain_fingerprint(text: str | None) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]).encode(), 42) for k in range(max(1, len(w) - 2))] if w else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    return root


@pytest.mark.parametrize("block", [20_000, 2])
def test_similar_documents_match_all_pairs(spark, monkeypatch, block):
    """With blocks of two, every key that three documents share is cut into parts."""
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    base = words(8, 400).split()
    rows = odd_rows() + [(100 + i, " ".join(base[:5 * i] + ["other"] + base[5 * i:]), "", "") for i in range(40)]
    want = {i: plain_fingerprint(text) for i, text, *_ in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, root string")
    found = fingerprints.similar_documents(docs.repartition(3)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{want[i]:016x}", c) for i, c in plain_components(want).items()}


def test_every_word_is_near_one_codeword():
    code = fingerprints.Golay()
    assert set(np.bincount(code.nearest(np.arange(1 << 23)))) == {1 << 11}


def test_close_fingerprints_share_a_key():
    rng, code = random.Random(3), fingerprints.Golay()
    first = [rng.getrandbits(64) for _ in range(3000)]
    second = [x ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))) for x in first]
    keys = [fingerprints._keys(np.array(x, dtype=np.uint64), code) for x in (first, second)]
    offered = [{(o, k) for k, o in zip(key.tolist(), owner.tolist())} for key, _, owner in keys]
    asked = [{(o, k) for k, a, o in zip(key.tolist(), ask.tolist(), owner.tolist()) if a} for key, ask, owner in keys]
    assert {o for o, _ in asked[0] & offered[1] | asked[1] & offered[0]} == set(range(3000))


def test_large_groups_are_linked_throughout():
    """A chain of fingerprints, each one bit from the next, in one group that is too large for single comparisons."""
    chain = np.cumsum([0, *[1 << i for i in range(63)]], dtype=np.uint64)
    a, b = fingerprints.linked(np.zeros(64, dtype=int), np.ones(64, dtype=int), chain)
    reached = {0}
    for _ in range(64):
        reached |= {int(y) for x, y in [*zip(a, b), *zip(b, a)] if int(x) in reached}
    assert reached == set(chain.tolist())


def plain_hard_negatives(rows: list[tuple], anchors: int) -> set[tuple]:
    out = set()
    for i, label, vector in rows:
        if i % anchors == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), j, m) for j, m, v in rows if j != i)
            for p, j, _ in [x for x in scores if x[2] == label][:5]:
                fit = [(n, k) for n, k, m in scores if m != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
                out |= {(i, j, place + 1, k, -p, -n) for place, (n, k) in enumerate(fit)}
    return out


def test_hard_negatives_match_brute_force(spark):
    """Few different components make many ties; the odd rows repeat an anchor, or have nulls, or no partner."""
    rng = np.random.default_rng(11)
    rows = [(i, i % 4, rng.integers(-3, 9, 12).tolist()) for i in range(400)]
    rows += [(1000, 77, [1] * 12), (1010, 1, [0] * 12), (1020, 2, [5])]
    odd = [rows[10], rows[10], (2000, None, [1] * 12), (2010, 1, None), (None, 1, [9] * 12)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, score string")
    found = hard_negatives.hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_hard_negatives(rows, 10)


def test_blocks_of_anchors_give_the_same(spark, monkeypatch):
    monkeypatch.setattr("voltcast.llm.common.BLOCK_NUMBERS", 100)
    rng = np.random.default_rng(12)
    rows = [(i, i % 3, rng.integers(-5, 9, 8).tolist()) for i in range(150)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    assert {tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()} == plain_hard_negatives(rows, 5)
    found = top_matches.top_matches(table.where("vec_id % 5 = 0"), table, 3).collect()
    want = {(i, k + 1, j, -s) for i, _, v in rows if i % 5 == 0 for k, (s, j) in enumerate(sorted(
        (-sum(a * b for a, b in zip(v, w)), j) for j, _, w in rows if j != i)[:3])}
    assert {tuple(r) for r in found} == want


def test_repeated_rows_push_no_match_out(spark):
    rows = [(i, [i + 1, 3]) for i in range(12)]
    table = spark.createDataFrame(rows + rows[:1] * 4 + rows[-1:] * 4 + [(None, [9, 9]), (50, None)], "vec_id long, vector array<long>")
    found = top_matches.top_matches(table.where("vec_id = 0"), table).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 11), (2, 10), (3, 9), (4, 8), (5, 7)]


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_match_all_pairs(spark):
    rng = random.Random(12)
    listed = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(500)} | {"a", "", "ab"})
    found = spelling.near_words(spark.createDataFrame([(w,) for w in listed], "word string")).collect()
    assert len(found) == len(set(found))
    assert {(r.word, r.near) for r in found} == {(a, b) for a in listed for b in listed if a != b and one_edit(a, b)}


def test_forms_lead_to_their_root(spark):
    """The misspelt words are made up for the test."""
    counts = {"garden": 1000, "gardeni": 90, "gardenix": 9, "gardenixy": 1, "gxrden": 201, "window": 30, "windom": 30, "windoww": 5, "silver": 7}
    rows = [(w, n, "") for w, n in counts.items()] + [(None, 5, ""), ("silver", 1, "")]
    found = {r.word: r for r in spelling.spelling_groups(spark.createDataFrame(rows, "word string, n long, form string")).collect()}
    assert len(found) == len(counts)
    assert {w: (r.form, r.root) for w, r in found.items()} == {
        "garden": (None, "garden"), "gardeni": ("garden", "garden"), "gardenix": ("gardeni", "garden"), "gardenixy": ("gardenix", "garden"),
        "gxrden": (None, "gxrden"), "window": (None, "window"), "windom": (None, "windom"),
        "windoww": ("window", "window"), "silver": (None, "silver")}
    assert found["silver"].n == 8 and found["garden"].n_near == 2 and found["gardenix"].form_n == 90


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Éa Büro-BÜRO's 7up"), (2, None), (None, "x" * 9000)], "doc_id long, text string")
    assert [r.word for r in spelling.runs_of_letters(docs).collect()] == ["Éa", "büro", "bÜro", "s", "up", "x" * 9000]
    assert spelling.vocabulary(spelling.runs_of_letters(docs), 2, 1).count() == 5


def test_empty_tables_give_empty_results(spark):
    results = [fingerprints.similar_documents(spark.createDataFrame([], "doc_id long, text string")),
               hard_negatives.hard_negatives(spark.createDataFrame([], "vec_id long, label int, vector array<long>"), F.lit(True)),
               spelling.spelling_groups(spark.createDataFrame([], "word string, n long"))]
    assert [r.count() for r in results] == [0, 0, 0]
