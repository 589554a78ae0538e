"""Low-pass filter of long series by convolution in overlapping blocks.

A series is cut into blocks of bounded length, and rows near an edge are also sent to the neighbour. So no window of
values is gathered for each row, and one very long series is spread over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators.prepare import read_prepared_series
from voltcast.operators.transforms import with_pos

#: Taps of the filter, and its cut-off frequency in cycles a row.
TAPS, CUTOFF = 128, 0.01 / 60
#: Rows of a block, without those that it shares with its neighbours.
BLOCK = 16_384


def lowpass_taps(taps: int = TAPS, cutoff: float = CUTOFF) -> np.ndarray:
    """Sinc taps under a Blackman window."""
    j = np.arange(taps)
    u, turn = j - (taps - 1) / 2, 2 * math.pi * j / (taps - 1)
    return 2 * cutoff * np.sinc(2 * cutoff * u) * (0.42 - 0.5 * np.cos(turn) + 0.08 * np.cos(2 * turn))


def smoothed(values: np.ndarray, taps: np.ndarray) -> np.ndarray:
    """Weighted means around each value; at the ends only the taps that meet a value count.

    Tap j lies over the value j - len(taps) / 2 places further on.
    """
    def summed(x: np.ndarray) -> np.ndarray:
        return np.convolve(x, taps[::-1])[len(taps) - 1 - len(taps) // 2:][:len(x)]

    return summed(values) / summed(np.ones(len(values)))


def lowpass_filter(prepared: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every prepared row with its smoothed value: ``meter_id, ts, smooth``."""
    taps, half = lowpass_taps(), TAPS // 2
    place = F.col("pos") - 1
    near = F.array_distinct(F.array(*[F.floor((place + shift) / block) for shift in (-half, 0, half)]))
    rows = with_pos(prepared).select("meter_id", "ts", "value", "pos", F.floor(place / block).alias("own"), F.explode(near).alias("block"))

    def filtered(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pos")
        group["smooth"] = smoothed(group["value"].to_numpy(), taps)
        return group.loc[group["own"] == group["block"], ["meter_id", "ts", "smooth"]]

    return rows.where("block >= 0").groupBy("meter_id", "block").applyInPandas(filtered, "meter_id long, ts timestamp, smooth double")


def run_fir_lowpass_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """All series, smoothed."""
    return lowpass_filter(read_prepared_series(spark, data_dir))
