"""Personal data in texts: fixed patterns, and credentials found by weak supervision.

Addresses, card and phone numbers follow fixed patterns. Credentials have no such form: for every
word that might be one, three labelers vote - its form, a word list for what stands before it, and
the signs around it. Expectation-maximisation over the votes of all documents tells how far each
labeler can be trusted, and a classifier learns from the resulting probabilities which spans to report.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read, scratch_folder, stored

KINDS = ("email", "ip", "card", "phone")
#: Words before a credential.
CREDENTIAL_WORDS = ("api_key", "apikey", "auth", "credential", "key", "passwd", "password", "pwd", "secret", "token")
#: Candidate words that the span classifier is fitted on at most.
SAMPLE = 20_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
# A digit with no digit before it begins a run, so a long row of digits is looked at once only.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]+")
_CANDIDATE = re.compile(r"[0-9](?<![A-Za-z0-9_+/-][0-9])[A-Za-z0-9_+/-]{7,}+|[A-Za-z_+/-]++[0-9][A-Za-z0-9_+/-]*+")
_BEFORE = re.compile(r"(?:" + "|".join(CREDENTIAL_WORDS) + r")[\"']?\s{0,3}[=:]?\s{0,3}[\"']?$", re.IGNORECASE)
_SIGNS = re.compile(r"[=:]\s{0,3}[\"']?$")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, found from their @ so that long words cost no more than others."""
    end, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > end and text[begin - 1] in _LOCAL:
            begin -= 1
        match = _DOMAIN.match(text, at) if begin < at else None
        if match:
            end = match.end()
            yield begin, end
        at = text.find("@", max(at + 1, end))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of all data with a fixed pattern, in this order."""
    found = [(0, a, b) for a, b in emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        parts = [x.lstrip("0") for x in match[0].split(".")]
        if all(len(x) <= 3 and int(x or "0") <= 255 for x in parts):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _DIGITS.sub("", match[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGITS.sub("", match[0])) <= 15:
            found.append((3, *match.span()))
    return found


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, list[float]]]:
    """Start, end, votes (a bit for each labeler) and features of words that might be credentials."""
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if end - start < 8 or any(a < end and start < b for _, a, b in taken):
            continue
        word, before = match[0], text[max(0, start - 24):start]
        digits = sum(c.isdigit() for c in word)
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(word, word[1:]))
        form, listed, signs = changes >= 3 and end - start >= 12, bool(_BEFORE.search(before)), bool(_SIGNS.search(before))
        yield start, end, form + 2 * listed + 4 * signs, [
            1.0, min(end - start, 64) / 32, digits / len(word), min(changes, 20) / 10, float(listed), float(signs),
            len(set(word)) / min(len(word), 36)]


def trusted(patterns: dict[int, int], labelers: int = 3, rounds: int = 50) -> dict[int, float]:
    """Probability that a span with each pattern of votes is right, by expectation-maximisation.

    Labelers err independently; the start is the share of votes in favour.
    """
    votes = np.array([[p >> i & 1 for i in range(labelers)] for p in patterns], dtype=float)
    n = np.array(list(patterns.values()), dtype=float)
    right = np.clip(votes.mean(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        rates = [((n * w) @ votes + [1.0] * labelers) / ((n * w).sum() + 2) for w in (right, 1 - right)]
        share = ((n * right).sum() + 1) / (n.sum() + 2)
        yes, no = ((votes * np.log(r) + (1 - votes) * np.log(1 - r)).sum(axis=1) for r in rates)
        right = 1 / (1 + np.exp(np.clip(no + math.log(1 - share) - yes - math.log(share), -500, 500)))
    return dict(zip(patterns, right.tolist()))


def classifier(features: np.ndarray, chances: np.ndarray, rounds: int = 15, calm: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression towards the given probabilities, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        said = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chances - said) - calm * weights
        weights += np.linalg.solve((features * (said * (1 - said))[:, None]).T @ features + calm * np.eye(len(weights)), slope)
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, fixed, spans.

    ``fixed`` lists the spans with a fixed pattern as kind:start:end, in code points with the end
    excluded, by kind and start, joined by commas; ``spans`` adds credentials as kind "secret".
    Spans of one kind never overlap. Null and empty texts have none, and both lists are then empty
    strings. Other columns are ignored, and an empty table gives an empty result.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, fixed, words = [], [], []
            for text in batch["text"].to_pylist():
                spans = fixed_spans(text or "")
                counts.append([sum(k == i for k, _, _ in spans) for i in range(len(KINDS))])
                fixed.append(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans))
                words.append([dict(zip(("start", "end", "votes", "features"), c)) for c in candidates(text or "", spans)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("votes", pa.int32()),
                                       ("features", pa.list_(pa.float64()))]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([c[i] for c in counts], pa.int64()) for i in range(len(KINDS))),
                 pa.array(fixed, pa.string()), pa.array(words, kind)],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "fixed", "words"])

    schema = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, fixed string, "
              "words array<struct<start: long, end: long, votes: int, features: array<double>>>")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(found, schema)
    rows = stored(rows, f"{scratch_folder(docs.sparkSession, 'personal-data')}/found")
    words = rows.select("doc_id", F.explode("words").alias("word")).select("doc_id", "word.*")
    patterns = {r["votes"]: r["count"] for r in words.groupBy("votes").count().orderBy("votes").collect()}
    weights = [0.0]
    if patterns:
        chance = trusted(patterns)
        sample = words.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(SAMPLE).select("votes", "features").collect()
        weights = classifier(np.array([r["features"] for r in sample]), np.array([chance[r["votes"]] for r in sample])).tolist()
    said = F.array(*[F.lit(w) for w in weights])
    secret = F.filter("words", lambda w: F.aggregate(F.zip_with(w["features"], said, lambda x, y: x * y), F.lit(0.0),
                                                     lambda a, b: a + b) > 0)
    named = F.transform(secret, lambda w: F.concat_ws(":", F.lit("secret"), w["start"], w["end"]))
    both = F.concat(F.when(F.col("fixed") == "", F.array().cast("array<string>")).otherwise(F.array("fixed")), named)
    return rows.select("doc_id", *(f"n_{k}" for k in KINDS), "fixed", F.array_join(both, ",").alias("spans"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    found = personal_data(read(spark, data_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2(F.col("fixed"), 256)).drop("fixed")
