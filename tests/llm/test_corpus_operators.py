"""Corpus operators against brute force, exact round trips and held-out labels; all rows are made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voltcast.llm import (exact_duplicates, language_models, mixing, near_duplicates, packing, personal_data, quality,
                          sharding, top_matches, web_text)
from voltcast.llm.common import connected_components, hashed_sample, scratch_folder

TEXT = "doc_id long, text string, size string, label string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone winter garden letter window copper silent travel market".split()) + str(rng.randint(0, 40))
                    for _ in range(n))


def odd_rows() -> list[tuple]:
    """Near copies, exact copies, null and empty texts, a long text and a repeated row; two columns have clashing names."""
    base = words(1, 120)
    rows = [(i, base.replace(f" {base.split()[i]} ", f" changed{i} ", 1)) for i in range(1, 9)]
    rows += [(20, base), (21, base.upper()), (22, base.replace(" ", "\n", 5)), (23, None), (24, ""), (25, " \t"), (26, "two words"),
             (27, "Two  words"), (28, words(2, 9000)), (29, "x" * 30000), (30, words(3, 40) + " " + base), (31, "éa b ß"), (31, "éa b ß")]
    return [(i, t, "s", "l") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), TEXT).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], TEXT)


def brute_components(rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, width, percent):
    found = near_duplicates.near_duplicates(docs, width, percent / 100).collect()
    assert len(found) == len(odd_rows())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(odd_rows(), width, percent)


def test_blocks_of_a_large_cluster_lose_no_link(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 2)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", 2)
    found = near_duplicates.near_duplicates(docs, 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(odd_rows(), 3, 85)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links, scratch_folder(spark, "test")).collect()
    assert {r.node: r.root for r in found} == {i: 1 for i in range(2, 61)}


@pytest.mark.parametrize("digest", [exact_duplicates.sha256, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_exact_duplicates_match_a_dictionary(docs, digest):
    """The second digest is so short that different texts share it; a batch of one file at a time keeps state."""
    groups = {}
    for i, text, *_ in odd_rows():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    found = exact_duplicates.duplicate_groups(docs, digest, files_per_batch=1).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == want
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_a_second_delivery_is_checked_against_the_first(spark, empty):
    folder = scratch_folder(spark, "deliveries")
    deliveries = [[(1, "a b"), (2, "c")], [], [(3, "ab"), (4, "d"), (5, "d")], [(6, "c  "), (7, "e")]]
    found = []
    for rows in deliveries:
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found.append({(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates.duplicate_groups(docs, folder=folder).collect()})
    assert found == [{(1, 1, 1, True), (2, 2, 1, True)}, set(), {(3, 1, 2, False), (4, 4, 2, True), (5, 4, 2, False)},
                     {(6, 6, 2, True), (7, 7, 1, True)}]


def test_a_stored_map_moves_few_records(spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat('ab', cast(id % 50 as int))").alias("text"))
    folder = scratch_folder(spark, "map")
    before = {r.doc_id: r.shard for r in sharding.sharded(many, 4, folder, 1024).collect()}
    after = sharding.sharded(many, 5, folder).toPandas()
    sizes = after.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert sum(before[i] != shard for i, shard in zip(after["doc_id"], after["shard"])) < 0.35 * 4000
    assert sharding.load_map(spark, folder).count() == 1024


def test_a_sample_has_different_rows(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("text"))
    found = [r.text for r in hashed_sample(rows, 1000).collect()]
    assert 900 < len(found) <= 1000 and len(set(found)) == len(found)
    assert hashed_sample(rows, 50_000).count() == 13_334


def clashing(rows: list[tuple], spark):
    """Documents with columns named like those that the stages work with."""
    names = ["source", "lang", "copy_number", "rate_id", "copies", "doc", "row", "quality", "count"]
    return spark.createDataFrame([(i, t, *[f"{n}{k}" for n in names]) for k, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))


STAGE_ROWS = [(1, words(1, 60)), (1, words(2, 60)), (2, words(1, 60) + " more"), (2, words(3, 50)), (3, words(3, 50)), (3, words(3, 50)), (None, words(2, 60)),
              (None, None), (4, ""), (5, words(4, 40)), (6, "x" * 50_000)]


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_columns_and_unrelated_rows(spark, number, tmp_path):
    """Rows share ids with others, are repeated, or have nulls; one text is very long."""
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, stage = clashing(STAGE_ROWS, spark), corpus_pipeline.STAGES[number][1]
    found = stage(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    rows = {tuple(r) for r in found.collect()}
    assert rows <= {tuple(r) for r in docs.collect()}
    texts = sorted((r[1] or "" for r in rows), key=str)
    if number == 1:
        assert texts == sorted({t or "" for _, t in STAGE_ROWS})
    elif number == 2:
        assert texts == sorted(["", "", words(1, 60), words(2, 60), words(3, 50), words(4, 40), "x" * 50_000])
        assert {r[0] for r in rows if r[1] == words(3, 50)} == {2}
    else:
        assert len(rows) == len(STAGE_ROWS)
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_the_last_stage_packs_every_row(spark):
    docs = clashing(STAGE_ROWS, spark)
    assert corpus_pipeline.packed_documents(spark, docs, "").where("piece = 0").count() == len(STAGE_ROWS)
    assert corpus_pipeline.packed_documents(spark, docs.limit(0), "").count() == 0


def test_shards_are_near_equal_and_maps_keep_versions(spark, docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('ab', cast(id % 50 as int))").alias("text"))
    folder = scratch_folder(spark, "map")
    found = sharding.sharded(many, 5, folder, 512).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["place"])
    first, latest = (dict(sharding.load_map(spark, folder, v).collect()) for v in (1, None))
    assert len(first) == len(latest) == 512 and first != latest
    assert sum(first[s] == latest[s] for s in first) > 300
    odd = sharding.sharded(docs, 2).collect()
    assert sorted(r["size"] for r in odd) == sorted(len((t or "").encode()) + 1 for _, t, *_ in odd_rows())


def test_words_have_the_tokens_that_the_tokenizer_gives():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = packing.WordTokens(tokenizer)
    for word in ["", ",", "Word,", "don't.", "'s,", "1.", "a.,", "ΣΑΣ", "İx", "H\u0331x", "a\u0301", "a\u0301,", "\u1100\u1161",
                 "ªº", "中文,", "a\u200db", "a\tb", "\U00010400x", "हिन्दी", "<|endoftext|>"]:
        assert np.frombuffer(words[word], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, want = Tokenizer.from_file(file), {}
    for i, text, *_ in odd_rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want |= {(i, k // 64): (k, zlib.crc32(np.array(ids[k:k + 64], "<u4").tobytes())) for k in range(0, len(ids), 64)}
    found = packing.packed_documents(docs, file, 64).toPandas()
    assert {(r.doc_id, r.piece): (r.start, r.ids_crc32) for r in found.itertuples()} == want
    for _, one in found.sort_values("offset").groupby("sequence_id"):
        assert list(one["offset"]) == [0, *one["length"].cumsum()[:-1]] and one["length"].sum() <= 64
    assert found.sequence_id.nunique() <= -(-found["length"].sum() // 64) + 1


def test_fullest_combination_matches_all_subsets():
    rng = random.Random(4)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        room = rng.randint(1, 80)
        best = max(sum(c) for n in range(len(items) + 1) for c in combinations(items, n) if sum(c) <= room)
        used = packing.fullest({x: items.count(x) for x in items}, room)
        assert sum(k * n for k, n in used.items()) == best and all(n <= items.count(k) for k, n in used.items())


def test_top_matches_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.integers(-40, 40, 40).tolist()) for i in range(120)] + [(200, [0] * 40), (201, [2**40] * 40), (202, [1])]
    vectors += [(300 + i, vectors[7][1]) for i in range(4)]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = top_matches.top_matches(table.where("vec_id % 10 = 0"), table).collect()
    for query_id, query in vectors:
        if query_id % 10 == 0:
            want = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != query_id)[:5]
            assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query_id] == want


def test_unusable_vectors(spark):
    rows = [([1.0],), ([None],), ([float("nan")],), ([float("inf")],), (None,), ([-0.001],)]
    found = spark.createDataFrame(rows, "v array<float>").where(top_matches.usable(F.col("v")))
    assert sorted(r.v[0] for r in found.select(top_matches.whole_numbers(F.col("v")).alias("v")).collect()) == [-1, 256]


def test_personal_data_matches_plain_patterns(spark):
    """The addresses and numbers are made up for the test."""
    rng = random.Random(6)
    parts = ["1", "25", "0", ".", "@", "a", "b-", "+", " ", "-", "(", "1.2.3.4", "x@y.z", "4111111111111111", "9" * 12]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 16)))
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
        found = personal_data.fixed_spans(text)
        assert [s[1:] for s in found if s[0] == 0] == mails and [s[1:] for s in found if s[0] == 1] == ips
    rows = [(i, f"plain text {words(i, 20)} password=4f9a8c{i:02d}be77d1 and x{i}@mail.org", "", "") for i in range(30)] + odd_rows()
    found = {r.doc_id: r for r in personal_data.personal_data(spark.createDataFrame(rows[:30] + [(99, None, "", "")], TEXT)).collect()}
    assert all(found[i].n_email == 1 and "secret:" in found[i].spans for i in range(30)) and found[99].spans == ""


def test_main_text_of_made_up_pages(spark):
    pages = [(i, "u", f"<html><body><nav><a href=x>Home {i}</a></nav><article><h1>Title {i}</h1><p>{words(i, 30)} &amp; more"
                      f"<p>End</article><div class=ad>{words(i + 50, 12)}</div></body></html>", "extra") for i in range(40)]
    odd = [(90, "u", None, ""), (91, None, "", ""), (92, "u", "<p>no article</p", ""), (93, "u", "<script>x</p>", ""), (90, "u", None, "")]
    found = web_text.main_texts(spark.createDataFrame(pages + odd, "page_id long, url string, html string, text string")).collect()
    assert len(found) == 45
    got = {r.page_id: r.text for r in found}
    assert all(got[i] == f"Title {i} {words(i, 30)} & more End" for i in range(40)) and got[90] == got[91] == ""


@pytest.mark.parametrize("start", ["<body>", "", "<body class=x>", "<noscript><link></noscript><body>"])
def test_a_head_without_an_end_tag_hides_nothing(start):
    page = web_text.Page(f"<html><head><meta charset=utf-8><title>Name</title>{start}<p>First</p><p>Second</p>")
    assert page.text(np.ones(len(page.described()))) == "First Second"


def test_the_corpus_keeps_what_the_classifier_calls_good(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline.quality, "scored", lambda texts, labels: texts.withColumn("quality", F.col("doc_id") / 100))
    rows = spark.createDataFrame([(i, "text") for i in (20, 40, 49, 50, 90)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.good_documents(spark, rows, str(tmp_path)).collect()} == {50, 90}


def test_text_directly_in_the_body_is_kept(spark):
    pages = [(1, "u", "<body>First <b>line</b>\n<i>goes</i> on<br>Second line<div class=menu>Home</div>Third</body>"), (2, "u", "Only <b>text</b>")]
    found = web_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "First line goes on Second line Third", 2: "Only text"}


def test_parts_with_unlisted_names_are_no_main_text(spark):
    """The adverts, menus and readers' comments are made up for the test."""
    inserts = ["<ul>" + "".join(f"<li><a href=x>Go {k}</a></li>" for k in range(7)) + "</ul>", "Buy seven lamps <a href=x>order here now</a>",
               "".join(f"<div><a href=u>Ann {k}</a><p>I liked this one a lot {k}</p></div>" for k in range(5))]
    pages = []
    for i in range(60):
        insert = f"<div class=zq7>{inserts[i % 3]}</div>" if i < 6 else ""
        text = "".join(f"<p>{words(9 * i + k, 20 + 9 * k)}</p>{insert if k == 2 else ''}" for k in range(5))
        tag = "div" if i < 6 else "article"
        pages.append((i, "u", f"<nav><a href=x>Home {i}</a></nav><{tag}><h1>Title {i}</h1>{text}</{tag}><div class=ad>{words(i, 9)}</div>"))
    found = web_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    want = {i: " ".join([f"Title {i}", *[words(9 * i + k, 20 + 9 * k) for k in range(5)]]) for i in range(60)}
    assert {r.page_id: r.text for r in found} == want


def labelled(spark):
    rows = [(i, words(i, 60) if i % 2 else " ".join(w.upper() + "!!" for w in words(i, 60).split()), i % 2) for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_quality_and_loss_differences_on_held_out_texts(spark, docs):
    table = labelled(spark)
    known = table.where("doc_id < 200").select("doc_id", "label")
    for r in quality.scored(table, known).where("doc_id >= 200").collect():
        assert (r.quality >= 0.5) == (r.label == 1)
    found = {r.doc_id: r.score for r in language_models.loss_differences(table, known.where("label = 1")).collect()}
    assert all((found[i] < 0) == (i % 2 == 1) for i in range(200, 300))
    assert language_models.loss_differences(docs, known.limit(0)).count() == quality.scored(docs, known.limit(0)).count() == len(odd_rows())


@pytest.mark.parametrize("package, span", [(1 << 22, 1 << 24), (700, 900)])
def test_losses_match_plain_counts(spark, docs, monkeypatch, package, span):
    """Words and pairs counted one by one, without the document in question; many packages and ranges change nothing."""
    monkeypatch.setattr(language_models.packages, "__defaults__", (package,))
    monkeypatch.setattr(language_models, "RANGE_BYTES", span)
    table = docs.select("doc_id", "text").unionByName(labelled(spark).select("doc_id", "text").where("doc_id between 100 and 130"))
    wanted = {i for i in range(100, 130, 3)} | {1, 2}
    found = language_models.loss_differences(table, spark.createDataFrame([(i,) for i in wanted], "doc_id long"))
    texts = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or ""))) for r in table.collect()]
    counts = [(i in wanted, i, Counter([*w, None] if w else []), Counter(zip([None, *w], [*w, None]) if w else [])) for i, w in texts]
    vocabulary = len(set().union(*(c[2] for c in counts)))
    sums = [[sum((c[k] for c in counts if c[0] or not own), Counter()) for k in (2, 3)] for own in (True, False)]
    want = []
    for (i, w), (marked, _, single, pair) in zip(texts, counts):
        both = []
        for (ones, twos), seen in zip(sums, (marked, True)):
            n = ones.total() - seen * single.total()
            loss = 0.0
            for a, b in zip([None, *w], [*w, None]) if w else ():
                alone = (ones[b] - seen * single[b] + 1) / (n + vocabulary)
                loss -= math.log((twos[a, b] - seen * pair[a, b] + 20 * alone) / (ones[a] - seen * single[a] + 20))
            both.append(loss / (len(w) + 1))
        want.append((-1 if i is None else i, len(w), *both, both[0] - both[1]))
    got = [(-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in found.collect()]
    assert np.allclose(sorted(got), sorted(want), atol=1e-9)


def test_rates_reach_their_targets(spark, docs):
    rows = [(i, ("der die das und " if i % 3 == 0 else "the of and with ") * (5 + i % 7), "de" if i % 3 == 0 else "en") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    for low in (0.0, 1.0):
        found = mixing.mixed(table, table, {"en": 0.5, "de": 0.5}, low).toPandas()
        totals = (np.stack(found.posterior) * (found.tokens * found.rate).to_numpy()[:, None]).sum(axis=0)
        assert totals[0] / totals.sum() == pytest.approx(0.5, abs=0.01) and found.rate.min() >= low
    assert mixing.mixed(docs, table.limit(0), {"en": 1.0, "de": 1.0}).count() == len(odd_rows())


@pytest.mark.parametrize("low", [0.0, 1.0])
def test_a_rare_domain_reaches_its_target(spark, low):
    rows = [(i, ("der die das und " if i % 100 == 0 else "the of and with ") * 8, "de" if i % 100 == 0 else "en") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = mixing.mixed(table, table, {"en": 0.7, "de": 0.3}, low).toPandas()
    totals = (np.stack(found.posterior) * (found.tokens * found.rate).to_numpy()[:, None]).sum(axis=0)
    assert totals[1] / totals.sum() == pytest.approx(0.3, abs=0.003) and found.rate.min() >= low


def test_empty_tables(spark, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    none = empty.select("doc_id", F.lit(1).alias("label"))
    results = [near_duplicates.near_duplicates(empty), exact_duplicates.duplicate_groups(empty), sharding.sharded(empty, 3),
               packing.packed_documents(empty, file), personal_data.personal_data(empty), quality.scored(empty, none),
               language_models.loss_differences(empty, none), mixing.mixed(empty, empty.select("text", F.lit("en").alias("domain")), {"en": 1.0}),
               top_matches.top_matches(*[spark.createDataFrame([], "vec_id long, vector array<long>")] * 2),
               web_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_digest_is_of_the_text_without_spaces(docs):
    found = {r.doc_id: r.digest for r in exact_duplicates.duplicate_groups(docs).collect()}
    assert found[26] == hashlib.sha256(b"twowords").hexdigest()
