"""Per-meter series transforms with their inverses: smoothing, scaling, detrending, binning.

Every transform reads the prepared (gap-free) series. Rows keep their position
``pos = (ts - first_ts) / step + 1``, which is arithmetic on the instant. Whole-series
statistics (mean, spread, quantiles, trend) are unordered per-meter window aggregates
and ordered steps are windows sorted by ``ts``, or NumPy on a meter's values where a window
would add up many rows again for each row. All reuse the hash partitioning by ``meter_id``
that the prepared series already carries, so no transform adds a shuffle.
A meter's rows are bounded by its time span over its step, not by the table size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.operators.prepare import PREPARED_SERIES_CTE, read_prepared_series


#: Spans of the exponentially weighted moving averages.
EWMA_SPANS = (3, 7, 10)
#: Equal-width bins of ``discretize_upper``.
DISCRETIZE_BINS = 20
#: Grid points of the empirical quantile transform.
QUANTILE_POINTS = 100
#: Mu of the mu-law companding.
MU = 100.0


def meter_window() -> Window:
    """All rows of a meter, unordered (whole-series statistics)."""
    return Window.partitionBy("meter_id")


def ordered_window() -> Window:
    """Rows of a meter in time order."""
    return Window.partitionBy("meter_id").orderBy("ts")


def with_pos(prepared: DataFrame) -> DataFrame:
    """Adds ``pos``, the 1-based position of each row in its meter's grid."""
    first = F.min("ts").over(meter_window())
    return prepared.withColumn(
        "pos", ((F.unix_seconds("ts") - F.unix_seconds(first)) / F.col("step_seconds") + 1).cast("long"))


def with_series_columns(prepared: DataFrame, added: str, compute: Callable[[np.ndarray], list[pa.Array]]) -> DataFrame:
    """``meter_id, ts, value`` and the columns ``added``, which ``compute`` makes from a meter's values in time order."""
    names = [column.split()[0] for column in added.split(", ")]

    def computed(own: pa.Table) -> pa.Table:
        own = own.sort_by("ts")
        for name, column in zip(names, compute(own["value"].to_numpy())):
            own = own.append_column(name, column)
        return own

    return (prepared.select("meter_id", "ts", "value").groupBy("meter_id")
            .applyInArrow(computed, f"meter_id long, ts timestamp, value double, {added}"))


def _safe_div(num: Column, den: Column) -> Column:
    """``num / den``, 0 when the denominator is 0 or null."""
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(num / den)


def linear_trend(prepared: DataFrame) -> DataFrame:
    """Adds ``trend``: least-squares line of value on position (flat when the slope is undefined)."""
    p = with_pos(prepared)
    slope = F.coalesce(F.regr_slope("value", "pos").over(meter_window()), F.lit(0.0))
    mean_v, mean_p = F.avg("value").over(meter_window()), F.avg("pos").over(meter_window())
    return (p.withColumn("_b", slope).withColumn("_mv", mean_v).withColumn("_mp", mean_p)
            .withColumn("trend", F.col("_mv") + F.col("_b") * (F.col("pos") - F.col("_mp")))
            .drop("_b", "_mv", "_mp"))


def rolling_mean(prepared: DataFrame) -> DataFrame:
    """Centred 3-row mean (two rows at the ends of a meter)."""
    w = ordered_window().rowsBetween(-1, 1)
    return prepared.select("meter_id", "ts", F.avg("value").over(w).alias("smooth"))


def run_rolling_mean_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_mean(read_prepared_series(spark, data_dir))


def positive_shift(prepared: DataFrame) -> DataFrame:
    """``shifted = value + shift`` with ``shift = 1 - min`` when the minimum is below 1."""
    lo = F.min("value").over(meter_window())
    shift = F.when(lo < 1, F.lit(1.0) - lo).otherwise(F.lit(0.0))
    return (prepared.withColumn("shift", shift)
            .select("meter_id", "ts", "shift", (F.col("value") + F.col("shift")).alias("shifted")))


def positive_shift_inverse(shifted: DataFrame) -> DataFrame:
    return shifted.withColumn("value", F.col("shifted") - F.col("shift"))


def run_positive_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_shift(read_prepared_series(spark, data_dir))


def theta_lines(prepared: DataFrame) -> DataFrame:
    """Theta line 0 (the linear trend) and theta line 2 (twice the deviation from it)."""
    t = linear_trend(prepared)
    return t.select("meter_id", "ts", F.col("trend").alias("line0"),
                    (F.col("trend") + 2 * (F.col("value") - F.col("trend"))).alias("line2"))


def run_theta_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return theta_lines(read_prepared_series(spark, data_dir))


def linear_detrend(prepared: DataFrame) -> DataFrame:
    """``detrended = value - trend``; adding ``trend`` back is the inverse."""
    t = linear_trend(prepared)
    return t.select("meter_id", "ts", "trend", (F.col("value") - F.col("trend")).alias("detrended"))


def run_linear_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_detrend(read_prepared_series(spark, data_dir))


def differencing(prepared: DataFrame) -> DataFrame:
    """First differences and the values rebuilt from the first value plus their running sum."""
    diff = F.col("value") - F.lag("value").over(ordered_window())
    running = ordered_window().rowsBetween(Window.unboundedPreceding, 0)
    return (prepared.withColumn("diff", diff)
            .withColumn("rebuilt", F.first("value").over(running)
                        + F.coalesce(F.sum("diff").over(running), F.lit(0.0)))
            .select("meter_id", "ts", "diff", "rebuilt"))


def run_differencing(spark: SparkSession, data_dir: str) -> DataFrame:
    return differencing(read_prepared_series(spark, data_dir))


def clip_outliers(prepared: DataFrame, k: float = 3.0) -> DataFrame:
    """Values clipped to mean plus or minus ``k`` sample standard deviations."""
    m = F.avg("value").over(meter_window())
    s = F.coalesce(F.stddev_samp("value").over(meter_window()), F.lit(0.0))
    return (prepared.withColumn("_lo", m - k * s).withColumn("_hi", m + k * s)
            .withColumn("clipped", F.least(F.greatest("value", "_lo"), F.col("_hi")))
            .select("meter_id", "ts", "value", "clipped",
                    (F.col("clipped") != F.col("value")).alias("was_clipped")))


def run_clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clip_outliers(read_prepared_series(spark, data_dir))


def discretize_upper(prepared: DataFrame, bins: int = DISCRETIZE_BINS) -> DataFrame:
    """Bin ``k`` (1..bins) of equal width and its upper edge ``min + k * (max - min) / bins``.

    The bin is the smallest ``k`` whose edge is at least the value; the quotient gives a
    first guess and one step either way fixes rounding at the edges.
    """
    lo, hi = F.min("value").over(meter_window()), F.max("value").over(meter_window())
    p = prepared.withColumn("_lo", lo).withColumn("_span", hi - lo)

    def edge(k: Column) -> Column:
        return F.col("_lo") + k * F.col("_span") / bins

    guess = F.least(F.greatest(F.ceil((F.col("value") - F.col("_lo")) * bins / F.col("_span")), F.lit(1)),
                    F.lit(bins))
    p = p.withColumn("_k", F.when(F.col("_span") > 0, guess).otherwise(F.lit(1)))
    k = (F.when((F.col("_k") > 1) & (F.col("value") <= edge(F.col("_k") - 1)), F.col("_k") - 1)
         .when((F.col("_k") < bins) & (F.col("value") > edge(F.col("_k"))), F.col("_k") + 1)
         .otherwise(F.col("_k")))
    p = p.withColumn("bin", k.cast("int"))
    upper = F.when(F.col("_span") > 0, edge(F.col("bin"))).otherwise(F.col("value"))
    return p.select("meter_id", "ts", "bin", upper.alias("upper"))


def run_discretize_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    return discretize_upper(read_prepared_series(spark, data_dir))


def standardize(prepared: DataFrame) -> DataFrame:
    """Adds ``z = (value - mean) / sample standard deviation`` (0 without spread)."""
    m = F.avg("value").over(meter_window())
    s = F.stddev_samp("value").over(meter_window())
    return prepared.withColumn("z", _safe_div(F.col("value") - m, s))


def mu_law(x: Column, mu: float = MU) -> Column:
    return F.signum(x) * F.log1p(F.lit(mu) * F.abs(x)) / F.lit(math.log1p(mu))


def mu_law_inverse(y: Column, mu: float = MU) -> Column:
    return F.signum(y) * (F.pow(F.lit(1.0 + mu), F.abs(y)) - 1) / F.lit(mu)


def mu_law_scaling(prepared: DataFrame) -> DataFrame:
    """Standardized values, then mu-law companded."""
    return standardize(prepared).select("meter_id", "ts", "z", mu_law(F.col("z")).alias("y"))


def run_mu_law_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return mu_law_scaling(read_prepared_series(spark, data_dir))


def ewma_values(values: np.ndarray, span: int) -> np.ndarray:
    """EWMA with ``alpha = 2 / (span + 1)`` started at the first value; a value that is no number leaves none after it."""
    series = pd.Series(values)
    return series.ewm(span=span, adjust=False).mean().mask(series.isna().cummax()).to_numpy()


def ewma(prepared: DataFrame, spans: tuple[int, ...] = EWMA_SPANS) -> DataFrame:
    """One row per prepared row and span."""
    wide = with_series_columns(prepared, ", ".join(f"e{s} double" for s in spans),
                               lambda values: [pa.array(ewma_values(values, s)) for s in spans])
    stacked = F.explode(F.array(*[F.struct(F.lit(s).alias("span"), F.col(f"e{s}").alias("ewma"))
                                  for s in spans]))
    return wide.select("meter_id", "ts", stacked.alias("e")).select("meter_id", "ts", "e.span", "e.ewma")


def run_ewma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ewma(read_prepared_series(spark, data_dir))


def seasonal_difference(prepared: DataFrame) -> DataFrame:
    """Values minus the meter's median at the same UTC time of day (``phase``)."""
    phase = F.unix_seconds("ts") % 86400
    by_phase = Window.partitionBy("meter_id", "phase")
    return (prepared.withColumn("phase", phase)
            .withColumn("phase_median", F.percentile("value", 0.5).over(by_phase))
            .select("meter_id", "ts", "phase_median",
                    (F.col("value") - F.col("phase_median")).alias("deseasoned")))


def run_seasonal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_difference(read_prepared_series(spark, data_dir))


def series_scalers(prepared: DataFrame) -> DataFrame:
    """Robust, min-max, max-abs and standard scalings; a zero spread gives 0."""
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(meter_window())
    p = (prepared.withColumn("_q", q)
         .withColumn("_lo", F.min("value").over(meter_window())).withColumn("_hi", F.max("value").over(meter_window()))
         .withColumn("_amax", F.max(F.abs("value")).over(meter_window()))
         .withColumn("_m", F.avg("value").over(meter_window()))
         .withColumn("_sd", F.stddev_pop("value").over(meter_window())))
    v = F.col("value")
    return p.select(
        "meter_id", "ts",
        _safe_div(v - F.col("_q")[1], F.col("_q")[2] - F.col("_q")[0]).alias("robust"),
        _safe_div(v - F.col("_lo"), F.col("_hi") - F.col("_lo")).alias("minmax"),
        _safe_div(v, F.col("_amax")).alias("maxabs"),
        _safe_div(v - F.col("_m"), F.col("_sd")).alias("standard"))


def run_series_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_scalers(read_prepared_series(spark, data_dir))


def quantile_scores(v: Column, grid: Column, points: int = QUANTILE_POINTS) -> Column:
    """Uniform score of ``v`` against an ascending quantile ``grid`` of ``points`` values."""
    below = F.size(F.filter(grid, lambda q: q < v))
    at_most = F.size(F.filter(grid, lambda q: q <= v))
    last = points - 1
    lower_q = F.get(grid, below - 1)
    upper_q = F.get(grid, below)
    between = (below - 1 + (v - lower_q) / (upper_q - lower_q)) / last
    return (F.when(at_most > below, (below + at_most - 1) / F.lit(2.0 * last))
            .when(below == 0, F.lit(0.0))
            .when(below >= points, F.lit(1.0))
            .otherwise(between))


def quantile_inverse(u: Column, grid: Column, points: int = QUANTILE_POINTS) -> Column:
    """Value of a uniform score: linear between the grid points around ``u * (points - 1)``."""
    x = F.least(F.greatest(u, F.lit(0.0)), F.lit(1.0)) * (points - 1)
    j = F.least(F.floor(x).cast("int"), F.lit(points - 2))
    lo, hi = F.get(grid, j), F.get(grid, j + 1)
    return lo + (x - j) * (hi - lo)


def quantile_transform(prepared: DataFrame, points: int = QUANTILE_POINTS) -> DataFrame:
    """Scores through the meter's empirical quantiles at ``j / (points - 1)``."""
    probs = F.array(*[F.lit(j / (points - 1)) for j in range(points)])
    p = prepared.withColumn("_grid", F.percentile("value", probs).over(meter_window()))
    return p.select("meter_id", "ts", "value", quantile_scores(F.col("value"), F.col("_grid"), points).alias("u"))


def run_quantile_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantile_transform(read_prepared_series(spark, data_dir))


_WITH_POS = "WITH " + PREPARED_SERIES_CTE + r""",
ps AS (
  SELECT meter_id, ts, value, row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS pos
  FROM prepared_series
)
"""

ROLLING_MEAN_FILTER_SQL = _WITH_POS + r"""
SELECT meter_id, ts,
       avg(value) OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth
FROM ps
"""

POSITIVE_SHIFT_SQL = _WITH_POS + r""",
s AS (SELECT *, CASE WHEN min(value) OVER (PARTITION BY meter_id) < 1
                     THEN 1 - min(value) OVER (PARTITION BY meter_id) ELSE 0.0 END AS shift FROM ps)
SELECT meter_id, ts, shift, value + shift AS shifted FROM s
"""

_TREND = r""",
t AS (
  SELECT *, coalesce(regr_intercept(value, pos) OVER (PARTITION BY meter_id), avg(value) OVER (PARTITION BY meter_id))
          + coalesce(regr_slope(value, pos) OVER (PARTITION BY meter_id), 0) * pos AS trend
  FROM ps
)
"""

THETA_LINES_SQL = _WITH_POS + _TREND + r"""
SELECT meter_id, ts, trend AS line0, trend + 2 * (value - trend) AS line2 FROM t
"""

LINEAR_DETREND_SQL = _WITH_POS + _TREND + r"""
SELECT meter_id, ts, trend, value - trend AS detrended FROM t
"""

DIFFERENCING_SQL = _WITH_POS + r""",
d AS (SELECT *, value - lag(value) OVER (PARTITION BY meter_id ORDER BY ts) AS diff FROM ps)
SELECT meter_id, ts, diff,
       first_value(value) OVER (PARTITION BY meter_id ORDER BY ts)
         + coalesce(sum(diff) OVER (PARTITION BY meter_id ORDER BY ts ROWS UNBOUNDED PRECEDING), 0) AS rebuilt
FROM d
"""

CLIP_OUTLIERS_SQL = _WITH_POS + r""",
s AS (SELECT *, avg(value) OVER (PARTITION BY meter_id) AS m,
             coalesce(stddev_samp(value) OVER (PARTITION BY meter_id), 0) AS s FROM ps),
c AS (SELECT *, least(greatest(value, m - 3 * s), m + 3 * s) AS clipped FROM s)
SELECT meter_id, ts, value, clipped, clipped <> value AS was_clipped FROM c
"""

DISCRETIZE_UPPER_SQL = _WITH_POS + r""",
s AS (SELECT *, min(value) OVER (PARTITION BY meter_id) AS lo, max(value) OVER (PARTITION BY meter_id) AS hi FROM ps),
b AS (
  SELECT s.meter_id, s.ts, s.value, s.lo, s.hi,
         coalesce(min(k.k) FILTER (WHERE s.value <= s.lo + k.k * (s.hi - s.lo) / 20), 20) AS bin
  FROM s, range(1, 21) k(k)
  GROUP BY s.meter_id, s.ts, s.value, s.lo, s.hi
)
SELECT meter_id, ts, CAST(bin AS INT) AS bin,
       CASE WHEN hi > lo THEN lo + bin * (hi - lo) / 20 ELSE value END AS upper
FROM b
"""

MU_LAW_SCALING_SQL = _WITH_POS + r""",
z AS (SELECT meter_id, ts,
             CASE WHEN coalesce(stddev_samp(value) OVER (PARTITION BY meter_id), 0) = 0 THEN 0.0
                  ELSE (value - avg(value) OVER (PARTITION BY meter_id)) / stddev_samp(value) OVER (PARTITION BY meter_id)
             END AS z
      FROM ps)
SELECT meter_id, ts, z, sign(z) * ln(1 + 100 * abs(z)) / ln(101) AS y FROM z
"""

EWMA_FILTER_SQL = _WITH_POS + r""",
spans AS (SELECT * FROM (VALUES (3), (7), (10)) v(span)),
pairs AS (
  SELECT a.meter_id, a.ts, sp.span, 2.0 / (sp.span + 1) AS alpha, a.pos AS i, b.pos AS j, b.value
  FROM ps a JOIN spans sp ON TRUE
  JOIN ps b ON b.meter_id = a.meter_id AND b.pos <= a.pos AND b.pos > a.pos - 12 * sp.span
)
SELECT meter_id, ts, CAST(span AS INT) AS span,
       sum(CASE WHEN j = 1 THEN pow(1 - alpha, i - 1) ELSE alpha * pow(1 - alpha, i - j) END * value)
       / sum(CASE WHEN j = 1 THEN pow(1 - alpha, i - 1) ELSE alpha * pow(1 - alpha, i - j) END) AS ewma
FROM pairs GROUP BY meter_id, ts, span, i
"""

SEASONAL_DIFFERENCE_SQL = _WITH_POS + r""",
m AS (SELECT *, median(value) OVER (PARTITION BY meter_id, epoch(ts)::BIGINT % 86400) AS phase_median FROM ps)
SELECT meter_id, ts, phase_median, value - phase_median AS deseasoned FROM m
"""

SERIES_SCALERS_SQL = _WITH_POS + r""",
s AS (
  SELECT meter_id, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
         quantile_cont(value, 0.75) AS q75, min(value) AS lo, max(value) AS hi, max(abs(value)) AS amax,
         avg(value) AS m, stddev_pop(value) AS sd
  FROM ps GROUP BY meter_id
)
SELECT p.meter_id, p.ts,
       CASE WHEN q75 - q25 = 0 THEN 0.0 ELSE (value - q50) / (q75 - q25) END AS robust,
       CASE WHEN hi - lo = 0 THEN 0.0 ELSE (value - lo) / (hi - lo) END AS minmax,
       CASE WHEN amax = 0 THEN 0.0 ELSE value / amax END AS maxabs,
       CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (value - m) / sd END AS standard
FROM ps p JOIN s USING (meter_id)
"""

QUANTILE_TRANSFORM_SQL = _WITH_POS + r""",
g AS (SELECT meter_id, quantile_cont(value, [""" + ", ".join(f"{j}/99" for j in range(100)) + r"""]) AS grid
      FROM ps GROUP BY meter_id),
c AS (
  SELECT p.meter_id, p.ts, p.value, g.grid,
         len(list_filter(g.grid, lambda q: q < p.value)) AS below,
         len(list_filter(g.grid, lambda q: q <= p.value)) AS at_most
  FROM ps p JOIN g USING (meter_id)
)
SELECT meter_id, ts, value,
       CASE WHEN at_most > below THEN (below + at_most - 1) / 198.0
            WHEN below = 0 THEN 0.0
            WHEN below >= 100 THEN 1.0
            ELSE (below - 1 + (value - grid[below]) / (grid[below + 1] - grid[below])) / 99.0 END AS u
FROM c
"""
