"""Pooled elastic net from the last values of a series, with its own coefficients for each step ahead.

The fit needs only sums of products of window values and labels. Tasks add them up over their meters by
matrix products, so no row per anchor and step ahead is ever made, and coordinate descent then works on the sums
of each step size alone, for all steps ahead at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators.baselines import forecast_targets, january_fit_frame, january_summary
from voltcast.operators.prepare import read_prepared_series
from voltcast.operators.splits import TRAIN_END

#: Values in a window, and penalties on the coefficients' absolute values and squares.
WINDOW, L1, L2 = 10, 0.1, 0.45
_SUMS = "step_seconds int, n long, squares array<double>, labels array<double>"


def window_sums(values: np.ndarray, window: int, horizon: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Samples of a series, products of window values with each other, and with the labels of every step ahead."""
    n = max(0, len(values) - horizon - window + 1)
    if not n:
        return 0, np.zeros((window, window)), np.zeros((window, horizon))
    x = np.lib.stride_tricks.sliding_window_view(values, window)[:n]
    y = np.lib.stride_tricks.sliding_window_view(values[window:], horizon)[:n]
    return n, x.T @ x, x.T @ y


def coordinate_descent(squares: np.ndarray, labels: np.ndarray, l1: float = L1, l2: float = L2, rounds: int = 10_000) -> np.ndarray:
    """Coefficients (a column for each label) that minimise mean squared error / 2 + l1 * sum|b| + l2 * sum(b^2).

    ``squares`` and ``labels`` are means of products over the samples.
    """
    b = np.zeros_like(labels)
    for _ in range(rounds):
        before = b.copy()
        for j in range(len(b)):
            rest = labels[j] - squares[j] @ b + squares[j, j] * b[j]
            b[j] = np.sign(rest) * np.maximum(np.abs(rest) - l1, 0) / (squares[j, j] + 2 * l2)
        if np.abs(b - before).max(initial=0) < 1e-13:
            break
    return b


def elastic_net_forecast(prepared: DataFrame, window: int = WINDOW) -> DataFrame:
    """Next day's forecast of every meter with at least ``window`` January rows: ``meter_id, h, ts, yhat``."""
    jan = january_fit_frame(prepared)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("pos", "value"))), lambda r: r["value"])
    scaled = jan.groupBy("meter_id", "step_seconds", "day_len").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"), in_order.alias("vals")).select(
        "meter_id", "step_seconds", "day_len", "mean", "sd",
        F.transform("vals", lambda v: F.when(F.col("sd") > 0, (v - F.col("mean")) / F.col("sd")).otherwise(0.0)).alias("vals"))

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, list] = {}
        for batch in batches:
            for step, horizon, values in zip(batch["step_seconds"], batch["day_len"], batch["vals"]):
                found = window_sums(np.asarray(values, dtype=float), window, horizon)
                totals[step] = [a + b for a, b in zip(totals[step], found)] if step in totals else list(found)
        yield pd.DataFrame([(step, n, a.ravel(), b.ravel()) for step, (n, a, b) in totals.items()],
                           columns=["step_seconds", "n", "squares", "labels"])

    def fitted(parts: pd.DataFrame) -> pd.DataFrame:
        n, squares, labels = max(1, parts["n"].sum()), np.sum(parts["squares"].tolist(), axis=0), np.sum(parts["labels"].tolist(), axis=0)
        b = coordinate_descent(squares.reshape(window, window) / n, labels.reshape(window, -1) / n)
        return pd.DataFrame({"step_seconds": parts["step_seconds"].iloc[0], "h": np.arange(1, b.shape[1] + 1), "b": list(b.T)})

    sums = scaled.select("step_seconds", "day_len", "vals").mapInPandas(summed, _SUMS)
    coefficients = sums.groupBy("step_seconds").applyInPandas(fitted, "step_seconds int, h int, b array<double>")
    last = scaled.where(F.size("vals") >= window).select("meter_id", "mean", "sd", F.slice("vals", -window, window).alias("x"))
    dot = F.aggregate(F.zip_with("x", "b", lambda x, b: x * b), F.lit(0.0), lambda a, x: a + x)
    return (forecast_targets(january_summary(jan)).withColumn("h", F.col("h").cast("int")).join(last, "meter_id")
            .join(coefficients, ["step_seconds", "h"]).select("meter_id", "h", "ts", (F.col("mean") + F.col("sd") * dot).alias("yhat")))


def run_elastic_net_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next day's forecast of every meter by the pooled elastic net."""
    return elastic_net_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))
