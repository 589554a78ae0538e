"""Document rates that bring a corpus to target weights of its domains.

A classifier fitted on a table of labelled texts predicts for every document how likely it belongs
to each domain. Projected-gradient least squares then finds a rate for every document, never below
a floor, with which the expected tokens of each domain match the target. An iteration is one sum over all
documents; only one number for each domain reaches the Spark driver. Everything is done by
DataFrame functions and Spark ML.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import hashed_sample, read, scratch_folder, stored

#: Labelled texts that the classifier is fitted on at most, and word features.
SAMPLE, FEATURES = 3000, 2048
#: Largest relative gap to a target that ends the iterations, as does one that no longer shrinks, and the most iterations.
GAP, ITERATIONS = 1e-4, 60


def words(text: Column) -> Column:
    """Lower-case words of a text, parted at white space; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), "\\s+"), lambda w: w != "")


def with_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], sample: int = SAMPLE) -> DataFrame:
    """doc_id, text_hash, tokens and posterior (a probability for each of ``domains``, in order).

    ``labelled`` has text and domain. Without texts of at least two domains every document is
    spread over the domains that the labels know, or else evenly over all.
    """
    known = (hashed_sample(labelled.where(F.col("domain").isin(domains)).select("text", "domain"), sample)
             .select(words(F.col("text")).alias("words"),
                     (F.array_position(F.lit(domains), F.col("domain")) - 1).cast("double").alias("label")))
    known = stored(known, f"{scratch_folder(docs.sparkSession, 'mixing')}/labelled")
    found = [int(row["label"]) for row in known.select("label").distinct().collect()]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    if len(found) < 2:
        even = F.array(*[F.lit(float(not found or i in found) / (len(found) or len(domains))) for i in range(len(domains))])
        return rows.select("doc_id", "text_hash", F.size("words").cast("long").alias("tokens"), even.alias("posterior"))
    steps = [HashingTF(inputCol="words", outputCol="counts", numFeatures=FEATURES),
             Normalizer(inputCol="counts", outputCol="features"),
             LogisticRegression(maxIter=25, regParam=1e-3, family="multinomial")]
    judged = Pipeline(stages=steps).fit(known).transform(rows)
    each = vector_to_array("probability")
    return judged.select("doc_id", "text_hash", F.size("words").cast("long").alias("tokens"),
                         F.array(*[F.coalesce(F.get(each, F.lit(i)), F.lit(0.0)) for i in range(len(domains))]).alias("posterior"))


def _rate(steps: list[list[float]], low: float) -> Column:
    """A document's rate after the given gradient steps, each followed by the projection."""
    if not steps:
        return F.lit(max(1.0, low))
    moves = F.array(*[F.array(*[F.lit(x) for x in step]) for step in steps])

    def moved(rate: Column, move: Column) -> Column:
        along = F.aggregate(F.zip_with("posterior", move, lambda p, x: p * x), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(low), rate + along)

    return F.aggregate(moves, F.lit(max(1.0, low)), moved)


def document_rates(posteriors: DataFrame, targets: dict[str, float], low: float = 0.0) -> DataFrame:
    """Add rate to stored ``posteriors``, so that expected tokens by domain have the target weights.

    Rates are at least ``low`` and as high as a rare domain needs. With ``low`` 0 the corpus keeps its size; with a higher
    one the total is the smallest in which no domain has to shrink. Domains without any tokens are
    left out of the match. Distances to the targets count in parts of a domain's present tokens,
    with which a full step never overshoots. A warning names the targets that are missed when the iterations end.
    """
    shares = [w / sum(targets.values()) for w in targets.values()]

    def totals(rate: Column) -> list[float]:
        sums = [F.sum(rate * F.col("tokens") * F.col("posterior")[i]) for i in range(len(shares))]
        return [x or 0.0 for x in posteriors.agg(*[s.alias(f"d{i}") for i, s in enumerate(sums)]).first()]

    have = totals(F.lit(1.0))
    live = [x > 1e-6 * sum(have) and w > 0 for x, w in zip(have, shares)]
    present = sum(w for w, on in zip(shares, live) if on) or 1.0
    size = max([x / (w / present) for x, w, on in zip(have, shares, live) if on], default=0.0) if low > 0 else sum(have)
    wanted = [size * w / present if on else 0.0 for w, on in zip(shares, live)]
    steps: list[list[float]] = []
    gaps, before = [0.0] * len(shares), 0.0
    while any(live) and len(steps) < ITERATIONS:
        gaps = [(w - x) / h if on else 0.0 for w, x, h, on in zip(wanted, totals(_rate(steps, low)), have, live)]
        worst = max(map(abs, gaps))
        if worst < GAP or abs(worst - before) < GAP / 10:
            break
        before = worst
        steps.append(gaps)
    missed = {name: round(x, 4) for name, x in zip(targets, gaps) if abs(x) >= 10 * GAP}
    if missed:
        logging.getLogger(__name__).warning("targets are missed by these parts of a domain's tokens: %s", missed)
    return posteriors.withColumn("rate", _rate(steps, low))


def copies(rate: Column, *key: str) -> Column:
    """How often to take a document: its rate, rounded up or down by a hash of ``key`` so that the mean holds."""
    chance = F.pmod(F.xxhash64(*key), F.lit(1 << 20)) / float(1 << 20)
    return F.floor(rate + chance).cast("int")


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], low: float = 0.0) -> DataFrame:
    """doc_id, text_hash, tokens, posterior, rate, copies: one row per document.

    ``targets`` gives each domain its weight. ``docs`` needs doc_id and text, ``labelled`` text and
    domain; other columns are ignored. Texts that are null or empty have no tokens and a rate like
    any other. Repeated rows get the same rate, and an empty table gives an empty result.
    """
    folder = scratch_folder(docs.sparkSession, "mixing")
    found = stored(with_posteriors(docs, labelled, list(targets)), f"{folder}/posteriors")
    return document_rates(found, targets, low).withColumn("copies", copies(F.col("rate"), "doc_id", "text_hash"))


#: Weights of the languages in the finished corpus.
LANGUAGES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def by_language(docs: DataFrame, low: float = 0.0) -> DataFrame:
    """Mix by language, which the documents that name theirs teach."""
    return mixed(docs, docs.select("text", F.lower(F.trim("lang")).alias("domain")), LANGUAGES, low)


def run_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and copies of every document for the target weights of the languages."""
    return by_language(read(spark, data_dir, "documents")).drop("text_hash")
