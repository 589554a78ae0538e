"""Forecast requests answered by a weighted mean of earlier days, with the weighting tuned on each history.

A request carries its whole history, so it is tuned and answered where its row lies: nothing is
shuffled or joined, and memory does not grow with the number of requests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.sources.requests import DAY, valid_requests
from voltcast.sources.tables import read_table

#: Day-weighting factors searched by the tuned request forecast (1.0 = the day-ago value alone).
TUNED_ALPHAS = (0.2, 0.4, 0.6, 0.8, 1.0)
#: Days back averaged by the tuned forecast.
TUNED_DAYS = 7
#: Share of a request's history span held out for tuning; at least one day.
VALIDATION_SHARE = 0.2
OBJECTIVES = ("rmse", "mape", "nrmse")


def _earlier_days(targets: np.ndarray, times: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values 1 to 7 days before each target, a column each, and whether they are known."""
    then = targets[:, None] - DAY * np.arange(1, TUNED_DAYS + 1)
    if not len(times):
        return np.zeros(then.shape), np.zeros(then.shape, dtype=bool)
    place = np.minimum(np.searchsorted(times, then), len(times) - 1)
    known = times[place] == then
    return np.where(known, values[place], 0.0), known


def _weighted_days(back: np.ndarray, known: np.ndarray, alpha: float) -> np.ndarray:
    """Mean of the known earlier days, day j weighted ``alpha * (1 - alpha) ** (j - n)`` with n the nearest one known."""
    beyond = np.maximum(np.arange(TUNED_DAYS) - known.argmax(axis=1)[:, None], 0)
    weights = np.where(known, alpha * (1 - alpha) ** beyond, 0.0)
    return (back * weights).sum(axis=1) / weights.sum(axis=1)


def _score(actual: np.ndarray, p: np.ndarray, objective: str) -> float | None:
    if objective == "mape":
        return float(np.mean(np.abs(actual - p) / np.maximum(np.abs(actual), 1e-6)) * 100)
    rmse, mean = float(np.sqrt(np.mean((actual - p) ** 2))), float(actual.mean())
    return rmse if objective == "rmse" else rmse / mean if abs(mean) > 1e-6 else None


def _best(first: int, last: int, times: np.ndarray, values: np.ndarray, objective: str) -> tuple[float | None, float | None]:
    """Score and factor that forecast the end of a history best; None when nothing there can be forecast."""
    held = times > last - max(DAY, (last - first) * VALIDATION_SHARE)
    back, known = _earlier_days(times[held], times, values)
    some = known.any(axis=1)
    if not some.any():
        return None, None
    scores = [(_score(values[held][some], _weighted_days(back[some], known[some], a), objective), a) for a in TUNED_ALPHAS]
    return min((s for s in scores if s[0] is not None), key=lambda s: (np.isnan(s[0]), *s), default=(None, None))


def _answers(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """For each request the tuned score and factor, if it is tuned, and its forecast."""
    for batch in columns:
        found = []
        for instants, times, values, horizon, objective, tune, own_alpha in zip(*batch):
            times, values = np.asarray(times, dtype=np.int64), np.asarray(values, dtype=float)
            score, alpha = _best(instants[0], instants[-1], times, values, objective) if tune and len(instants) else (None, None)
            targets = np.zeros(0, dtype=np.int64)
            if len(instants) > 1:
                gaps, counts = np.unique(np.diff(instants), return_counts=True)
                targets = instants[-1] + gaps[counts.argmax()] * np.arange(1, horizon + 1)
            back, known = _earlier_days(targets, times, values)
            some, yhat = known.any(axis=1), np.full(len(targets), None)
            yhat[some] = _weighted_days(back[some], known[some], own_alpha if alpha is None else alpha)
            found.append((score, alpha, yhat, targets))
        yield pd.DataFrame(found, columns=["score", "alpha", "fc_values", "fc_unixtime"])


def request_tuned_forecast(requests: DataFrame) -> DataFrame:
    """Per valid request: tune the day weighting on the held-out tail by the requested objective,
    then forecast the horizon; returns the payload arrays and the chosen parameter and score.

    ``enable_hpo`` false keeps ``alpha`` from ``model_params`` (JSON ``{"alpha": x}``) or 1.0.
    """
    objective = F.lower(F.trim(F.col("tuning_objective")))
    given = F.get_json_object("model_params", "$.alpha").cast("double")
    timed = F.filter("history", lambda e: e["t"].isNotNull())
    known = F.filter(timed, lambda e: e["v"].isNotNull())
    name = F.when(F.col("col_name").endswith("_pred"), F.col("col_name")).otherwise(F.concat("col_name", F.lit("_pred")))
    rows = valid_requests(requests).select(
        "request_id", name.alias("fc_col"), "horizon", "enable_hpo", timed["t"].alias("instants"), known["t"].alias("times"),
        known["v"].alias("values"), F.when(objective.isin(*OBJECTIVES), objective).otherwise("rmse").alias("objective"),
        F.when(given.between(0.01, 1.0), given).otherwise(1.0).alias("own_alpha"))
    answers = F.pandas_udf(_answers, "score double, alpha double, fc_values array<double>, fc_unixtime array<bigint>")
    answer = answers("instants", "times", "values", "horizon", "objective", F.coalesce("enable_hpo", F.lit(False)), "own_alpha")
    return rows.withColumn("found", answer).select(
        "request_id", "fc_col", "found.fc_values", "found.fc_unixtime", F.coalesce("found.alpha", "own_alpha").alias("alpha"),
        "objective", "found.score", (F.col("enable_hpo") & F.col("found.alpha").isNotNull()).alias("tuned"))


def run_request_tuned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_tuned_forecast(read_table(spark, data_dir, "forecast_requests"))
