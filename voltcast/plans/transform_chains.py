"""Lossless transform chains of stored templates: applied to a meter's January, forecast, and inverted.

Each different chain of a meter is worked out once, however many candidates share it. A
task holds one meter's January rows and its chains; Spark deals the meters over the tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators.baselines import january_fit_frame
from voltcast.operators.prepare import read_prepared_series
from voltcast.sources.tables import read_table
from voltcast.sources.templates import ENSEMBLE, known_model, template_rows

#: Transforms that can be inverted without loss.
LOSSLESS = ("RobustScaler", "MinMaxScaler", "MaxAbsScaler", "StandardScaler", "PositiveShift", "Detrend",
            "DifferencedTransformer", "SeasonalDifference")

#: Restores values from transformed ones; the flag tells whether they follow the series or are the series.
Inverse = Callable[[np.ndarray, bool], np.ndarray]


def _scaled(x: np.ndarray, centre: float, spread: float) -> tuple[np.ndarray, Inverse]:
    spread = spread or 1.0
    return (x - centre) / spread, lambda z, ahead: z * spread + centre


def _detrended(x: np.ndarray, phi: float, ahead_rows: int) -> tuple[np.ndarray, Inverse]:
    known, pos = ~np.isnan(x), np.arange(1.0, len(x) + 1)
    p = pos - pos[known].mean()
    slope = (p[known] * x[known]).sum() / ((p[known] ** 2).sum() or 1.0)
    line = x[known].mean() + slope * p
    further = line[-1] + slope * np.cumsum(phi ** np.arange(1, ahead_rows + 1))
    return x - line, lambda z, ahead: z + (further if ahead else line)


def _differenced(x: np.ndarray) -> tuple[np.ndarray, Inverse]:
    first = int(np.argmax(~np.isnan(x)))

    def inverse(z: np.ndarray, ahead: bool) -> np.ndarray:
        if ahead:
            return x[-1] + np.cumsum(z)
        return np.concatenate([x[:first + 1], x[first] + np.cumsum(z[first + 1:])])

    return np.concatenate([[np.nan], np.diff(x)]), inverse


def _deseasoned(x: np.ndarray, period: int, method: str, ahead_rows: int) -> tuple[np.ndarray, Inverse]:
    pos = np.arange(1, len(x) + ahead_rows + 1) % period
    levels = pd.Series(x).groupby(pos[:len(x)]).agg("median" if method == "median" else "mean")
    season = levels.reindex(pos).fillna(0.0).to_numpy()
    return x - season[:len(x)], lambda z, ahead: z + (season[len(x):] if ahead else season[:len(x)])


def transformed(x: np.ndarray, step: dict, ahead_rows: int) -> tuple[np.ndarray, Inverse]:
    """One transform of a series, whose first rows may be empty, and its inverse."""
    name = step["name"]
    if name == "Detrend":
        return _detrended(x, 1.0 if step["phi"] is None else step["phi"], ahead_rows)
    if name == "DifferencedTransformer":
        return _differenced(x)
    if name == "SeasonalDifference":
        return _deseasoned(x, step["lag_1"] or ahead_rows, (step["method"] or "").lower(), ahead_rows)
    known = x[~np.isnan(x)]
    low, high = known.min(), known.max()
    if name == "PositiveShift":
        return _scaled(x, min(low - 1.0, 0.0), 1.0)
    if name == "MinMaxScaler":
        return _scaled(x, low, high - low)
    if name == "MaxAbsScaler":
        return _scaled(x, 0.0, np.abs(known).max())
    if name == "StandardScaler":
        return _scaled(x, known.mean(), known.std())
    lower, middle, upper = np.quantile(known, [0.25, 0.5, 0.75])
    return _scaled(x, middle, upper - lower)


def chain_forecast(x: np.ndarray, steps: list[dict], season: int) -> tuple[np.ndarray, float]:
    """The next ``season`` values, repeating the transformed series, and the largest error of the inverted series."""
    z, inverses = x, []
    for step in steps:
        z, inverse = transformed(z, step, season)
        inverses.append(inverse)
    ahead = z[-season:]
    for inverse in reversed(inverses):
        z, ahead = inverse(z, False), inverse(ahead, True)
    return ahead, float(np.abs(z - x).max())


def template_chains(templates: DataFrame) -> DataFrame:
    """``template_id, row_key, meter_id, steps`` of the meters' single candidates with lossless transforms alone."""
    rows = template_rows(templates).filter(
        F.col("meter_id").isNotNull() & known_model(F.col("model")) & (F.col("model") != ENSEMBLE) & ~F.col("is_ensemble"))
    return (rows.filter(F.forall("transforms", lambda name: name.isin(*LOSSLESS)))
            .select("template_id", "row_key", "meter_id", F.col("transform_steps").alias("steps")))


def transform_chain_roundtrip(prepared: DataFrame, templates: DataFrame) -> DataFrame:
    """``template_id, row_key, h, meter_id, ts, yhat, max_error`` for the day after each meter's last January row.

    Meters with less than two days of January rows are left out.
    """
    january = january_fit_frame(prepared).filter(F.col("n") >= 2 * F.col("day_len")).select(
        "meter_id", "pos", "value", "day_len", "step_seconds", F.unix_seconds("ts").alias("t"))
    chains = template_chains(templates).withColumn("chain", F.to_json("steps"))

    def forecasts(own: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(own) and len(series):
            series = series.sort_values("pos")
            season, step, last = (int(series[c].iloc[-1]) for c in ("day_len", "step_seconds", "t"))
            h = np.arange(1, season + 1)
            for chain, steps in zip(own["chain"], own["steps"]):
                yhat, error = chain_forecast(series["value"].to_numpy(float), list(steps), season)
                parts.append(pd.DataFrame({"meter_id": own["meter_id"].iloc[0], "chain": chain, "h": h, "t": last + h * step,
                                           "yhat": yhat, "max_error": error}))
        return pd.concat(parts) if parts else pd.DataFrame(columns=["meter_id", "chain", "h", "t", "yhat", "max_error"])

    different = chains.select("meter_id", "chain", "steps").dropDuplicates(["meter_id", "chain"])
    found = (different.groupBy("meter_id").cogroup(january.groupBy("meter_id"))
             .applyInPandas(forecasts, "meter_id long, chain string, h int, t long, yhat double, max_error double"))
    return (chains.join(found, ["meter_id", "chain"])
            .select("template_id", "row_key", "h", "meter_id", F.timestamp_seconds("t").alias("ts"), "yhat", "max_error"))


def run_transform_chain_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return transform_chain_roundtrip(read_prepared_series(spark, data_dir), read_table(spark, data_dir, "model_templates"))
