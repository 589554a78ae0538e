"""Shallow decision trees on the calendar, one per meter, whose rules can be read.

January values are summed by local hour and weekday first. A tree is grown from these few sums, so its cost does
not depend on how many readings a meter has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.functions.calendar import local_hour, local_weekday
from voltcast.operators.baselines import forecast_targets, january_fit_frame, january_summary
from voltcast.operators.prepare import read_prepared_series
from voltcast.operators.splits import TRAIN_END

DEPTH = 3
#: Gains closer than this part of a meter's total sum of squares count as equal.
TIE = 1e-9


def leaves(cells: np.ndarray, tie: float, depth: int = DEPTH, bounds: tuple[float, ...] = (-1, 23, -1, 6)) -> Iterator[tuple]:
    """Bounds, number of values and their sum for each leaf of the tree.

    ``cells`` has the columns hour, weekday, number of values and their sum. Bounds are the hour above which and up to
    which the leaf reaches, and the same for the weekday. Of splits whose gains differ by less than ``tie`` the first wins.
    """
    n, s = cells[:, 2].sum(), cells[:, 3].sum()
    splits = [(feature, cut) for feature in range(2) for cut in np.unique(cells[:, feature])[:-1]] if depth else []
    gains = []
    for feature, cut in splits:
        m, t = cells[cells[:, feature] <= cut, 2:].sum(axis=0)
        gains.append(t * t / m + (s - t) ** 2 / (n - m) - s * s / n)
    if max(gains, default=0) <= tie:
        yield *bounds, n, s
        return
    feature, cut = next(split for split, gain in zip(splits, gains) if gain > max(gains) - tie or gain == max(gains))
    low, at = cells[:, feature] <= cut, 2 * feature
    yield from leaves(cells[low], tie, depth - 1, (*bounds[:at + 1], cut, *bounds[at + 2:]))
    yield from leaves(cells[~low], tie, depth - 1, (*bounds[:at], cut, *bounds[at + 1:]))


def calendar_trees(jan: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Leaves of every meter's tree: meter_id, their bounds, ``yhat``, ``leaf_rows`` and ``rule``."""
    # Values count from the meter's lowest, so a constant series has no spread at all, not even by rounding.
    above = F.col("value") - F.min("value").over(Window.partitionBy("meter_id"))
    cells = (jan.withColumn("above", above).groupBy("meter_id", local_hour().alias("hour"), local_weekday().alias("weekday"))
             .agg(F.count("*").alias("n"), F.sum("above").alias("total"), F.sum(F.col("above") ** 2).alias("squares"),
                  F.min(F.col("value") - F.col("above")).alias("lowest")))
    numbers = F.array(*[F.col(c).cast("double") for c in ("hour", "weekday", "n", "total")])
    meters = cells.groupBy("meter_id").agg(F.array_sort(F.collect_list(numbers)).alias("cells"), F.min("lowest").alias("lowest"),
                                           (F.sum("squares") - F.sum("total") ** 2 / F.sum("n")).alias("spread"))

    def grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(meter, *leaf) for meter, cells, spread in zip(batch["meter_id"], batch["cells"], batch["spread"])
                    for leaf in leaves(np.stack(cells), TIE * max(spread, 0.0), depth)]
            yield pd.DataFrame(rows, columns=["meter_id", "hour_above", "hour_to", "weekday_above", "weekday_to", "leaf_rows", "total"])

    found = meters.select("meter_id", "cells", "spread").mapInPandas(
        grown, "meter_id long, hour_above int, hour_to int, weekday_above int, weekday_to int, leaf_rows long, total double")
    limits = [F.when(F.col(c) != open_end, F.concat(F.lit(text), F.col(c))) for c, open_end, text in (
        ("hour_above", -1, "hour > "), ("hour_to", 23, "hour <= "), ("weekday_above", -1, "weekday > "), ("weekday_to", 6, "weekday <= "))]
    rule = F.concat_ws(" and ", *limits)
    return (found.join(meters.select("meter_id", "lowest"), "meter_id")
            .withColumn("yhat", F.col("lowest") + F.col("total") / F.col("leaf_rows"))
            .withColumn("rule", F.when(rule == "", "always").otherwise(rule)).drop("total", "lowest"))


def calendar_tree_forecast(prepared: DataFrame) -> DataFrame:
    """Next day's forecast of every meter: ``meter_id, h, ts, yhat, leaf_rows, rule``."""
    jan = january_fit_frame(prepared)
    targets = forecast_targets(january_summary(jan)).withColumns({"hour": local_hour(), "weekday": local_weekday()})
    inside = ((F.col("hour") > F.col("hour_above")) & (F.col("hour") <= F.col("hour_to"))
              & (F.col("weekday") > F.col("weekday_above")) & (F.col("weekday") <= F.col("weekday_to")))
    return (targets.join(calendar_trees(jan), "meter_id").where(inside)
            .select("meter_id", F.col("h").cast("int"), "ts", "yhat", "leaf_rows", "rule"))


def run_calendar_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next day's forecast of every meter by its calendar tree."""
    return calendar_tree_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))
