"""Cleaning transforms: gap filling, anomaly removal, power transform, band-pass filter, level shifts.

Like :mod:`voltcast.operators.transforms`, every step is a per-meter window or
aggregate over the prepared (or null-keeping) grid, reusing its partitioning by meter.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.operators.prepare import PREPARED_SERIES_CTE, grid_with_readings, read_prepared_series
from voltcast.operators.transforms import meter_window, ordered_window, with_series_columns
from voltcast.sources.readings import read_clean_readings
from voltcast.sources.tables import read_table

#: Fill methods of ``fill_missing_values``.
FILL_METHODS = ("ffill", "rolling_mean_24", "mean", "zero", "nearest", "time")
#: Rows of the trailing mean used by fills.
TRAILING_ROWS = 24
#: Anomalies lie farther than this many MADs from the median.
MAD_FACTOR = 5.0
#: Yeo-Johnson exponents searched, -2.0 to 2.0 by 0.5.
POWER_LAMBDAS = tuple(-2.0 + 0.5 * k for k in range(9))
#: Band-pass: periods kept (rows) and number of leads and lags.
BAND_LOW_PERIOD, BAND_HIGH_PERIOD, BAND_K = 28, 4, 12
#: Level shifts: rows on each side, threshold in standard deviations, most shifts per meter.
SHIFT_WINDOW, SHIFT_SIGMAS, SHIFT_MAX = 90, 3.0, 5


def _known(value: str) -> Column:
    return F.when(F.col(value).isNotNull(), F.struct(F.col("ts").alias("t"), F.col(value).alias("v")))


def fill_missing(grid: DataFrame, value: str = "clean_value") -> DataFrame:
    """One row per grid row and fill method; non-null values are kept as they are.

    ``grid`` holds ``meter_id, ts, <value>`` with nulls where nothing usable was read.
    """
    before = ordered_window().rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("meter_id").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, 0)
    trailing = ordered_window().rowsBetween(-(TRAILING_ROWS - 1), 0)
    g = (grid.withColumn("prev", F.last(_known(value), ignorenulls=True).over(before))
         .withColumn("next", F.last(_known(value), ignorenulls=True).over(after))
         .withColumn("roll", F.avg(value).over(trailing))
         .withColumn("mean", F.avg(value).over(meter_window())))
    t = F.unix_seconds("ts")
    pt, nt = F.unix_seconds(F.col("prev.t")), F.unix_seconds(F.col("next.t"))
    pv, nv = F.col("prev.v"), F.col("next.v")
    nearest = (F.when(F.col("prev").isNull(), nv).when(F.col("next").isNull(), pv)
               .when(t - pt <= nt - t, pv).otherwise(nv))
    linear = (F.when(F.col("prev").isNotNull() & F.col("next").isNotNull() & (nt > pt),
                     pv + (nv - pv) * (t - pt) / (nt - pt))
              .otherwise(F.coalesce(pv, nv)))
    fills = {"ffill": pv, "rolling_mean_24": F.col("roll"), "mean": F.col("mean"),
             "zero": F.lit(0.0), "nearest": nearest, "time": linear}
    v = F.col(value)
    methods = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.coalesce(v, fills[m]).alias("filled"))
                                  for m in FILL_METHODS]))
    return g.select("meter_id", "ts", methods.alias("f")).select("meter_id", "ts", "f.method", "f.filled")


def null_keeping_grid(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Regular grid of each meter with at least one non-null value; missing readings as null."""
    grid = grid_with_readings(clean, meters)
    return (grid.withColumn("_values", F.count("clean_value").over(meter_window()))
            .filter(F.col("_values") > 0).select("meter_id", "ts", "clean_value"))


def run_fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = null_keeping_grid(read_clean_readings(spark, data_dir), read_table(spark, data_dir, "meters"))
    return fill_missing(grid)


def mad_anomalies(prepared: DataFrame, factor: float = MAD_FACTOR, trailing: int = TRAILING_ROWS) -> DataFrame:
    """Values farther than ``factor`` MADs from the median, replaced by a trailing mean.

    The replacement is the mean of the non-anomalous values among the ``trailing`` rows
    before the row (null when there are none).
    """
    med = F.percentile("value", 0.5).over(meter_window())
    p = prepared.withColumn("_dev", F.abs(F.col("value") - med))
    p = p.withColumn("_mad", F.percentile("_dev", 0.5).over(meter_window()))
    anomaly = (F.col("_mad") > 0) & (F.col("_dev") > factor * F.col("_mad"))
    p = p.withColumn("is_anomaly", anomaly)
    kept = F.when(~F.col("is_anomaly"), F.col("value"))
    back = F.avg(kept).over(ordered_window().rowsBetween(-trailing, -1))
    return p.select("meter_id", "ts", "value", "is_anomaly",
                    F.when(F.col("is_anomaly"), back).otherwise(F.col("value")).alias("filled"))


def run_mad_anomaly_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    return mad_anomalies(read_prepared_series(spark, data_dir))


def yeo_johnson(v: Column, lam: float) -> Column:
    """Yeo-Johnson transform of ``v`` for a fixed exponent."""
    pos = F.log1p(v) if lam == 0 else (F.pow(v + 1, F.lit(lam)) - 1) / lam
    neg = -F.log1p(-v) if lam == 2 else -(F.pow(1 - v, F.lit(2 - lam)) - 1) / (2 - lam)
    return F.when(v >= 0, pos).otherwise(neg)


def power_transform(prepared: DataFrame, lambdas: tuple[float, ...] = POWER_LAMBDAS) -> DataFrame:
    """Yeo-Johnson with the exponent of largest log-likelihood per meter (constant series: 1).

    All candidate variances are one aggregate per meter; ties go to the exponent closer
    to 1, then the smaller one.
    """
    v = F.col("value")
    aggs = [F.var_pop(yeo_johnson(v, lam)).alias(f"var{i}") for i, lam in enumerate(lambdas)]
    stats = prepared.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.signum(v) * F.log1p(F.abs(v))).alias("slog"),
        (F.max(v) == F.min(v)).alias("constant"), *aggs)
    cands = F.array(*[
        F.struct((F.lit(0.5) * F.col("n") * F.log(F.col(f"var{i}")) - (lam - 1) * F.col("slog")).alias("neg_ll"),
                 F.lit(abs(lam - 1)).alias("dist"), F.lit(lam).alias("lam"))
        for i, lam in enumerate(lambdas)])
    best = stats.select("meter_id", F.when(F.col("constant"), F.lit(1.0))
                        .otherwise(F.array_min(cands)["lam"]).alias("lambda"))
    p = prepared.join(best, "meter_id")
    transformed = F.lit(None).cast("double")
    for lam in lambdas:
        transformed = F.when(F.col("lambda") == lam, yeo_johnson(v, lam)).otherwise(transformed)
    return p.select("meter_id", "ts", "lambda", transformed.alias("transformed"))


def run_power_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return power_transform(read_prepared_series(spark, data_dir))


def bandpass_weights(low: int = BAND_LOW_PERIOD, high: int = BAND_HIGH_PERIOD, k: int = BAND_K) -> list[float]:
    """Baxter-King weights ``B_-k .. B_k`` for periods ``high`` to ``low`` rows, summing to 0."""
    a, b = 2 * math.pi / low, 2 * math.pi / high
    half = [(b - a) / math.pi] + [(math.sin(j * b) - math.sin(j * a)) / (math.pi * j) for j in range(1, k + 1)]
    full = half[:0:-1] + half
    mean = sum(full) / len(full)
    return [w - mean for w in full]


def bandpass(prepared: DataFrame, k: int = BAND_K) -> DataFrame:
    """Cycle component: weighted sum of the ``k`` leads and lags; null within ``k`` rows of an end."""
    w = ordered_window()
    weights = bandpass_weights(k=k)
    terms = []
    for j, b in zip(range(-k, k + 1), weights):
        shifted = F.lag("value", -j).over(w) if j < 0 else (F.lead("value", j).over(w) if j > 0 else F.col("value"))
        terms.append(F.lit(b) * shifted)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return prepared.select("meter_id", "ts", total.alias("cycle"))


def run_bandpass_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return bandpass(read_prepared_series(spark, data_dir))


def _jumps(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place with ``window`` values before it and from it on: the rise of their mean, and their pooled deviation."""
    runs = [values[i:len(values) - window + 1 + i] for i in range(window)]
    mean = sum(runs) / window
    variance = sum((run - mean) ** 2 for run in runs) / (window - 1)
    return mean[window:] - mean[:-window], np.sqrt((variance[window:] + variance[:-window]) / 2)


def _shift_columns(values: np.ndarray, window: int, sigmas: float, max_shifts: int) -> list[pa.Array]:
    """``jump``, ``is_shift`` and ``shift`` of one meter's values in time order."""
    n = len(values)
    jump, is_shift, complete = np.zeros(n), np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    if n >= 2 * window:
        complete[window:n - window + 1] = True
        jump[complete], deviation = _jumps(values, window)
        size = np.abs(jump[complete])
        padded = np.concatenate([np.full(window, -1.0), size, np.full(window, -1.0)])
        left = np.maximum.reduce([padded[i:i + len(size)] for i in range(window)])
        right = np.maximum.reduce([padded[window + i:window + i + len(size)] for i in range(1, window + 1)])
        peaks = np.flatnonzero((size > sigmas * deviation) & (left < size) & (right <= size))
        is_shift[window + peaks[np.argsort(-size[peaks], kind="stable")][:max_shifts]] = True
    return [pa.array(jump, mask=~complete), pa.array(is_shift), pa.array(np.cumsum(np.where(is_shift, jump, 0.0)))]


def level_shifts(prepared: DataFrame, window: int = SHIFT_WINDOW, sigmas: float = SHIFT_SIGMAS,
                 max_shifts: int = SHIFT_MAX) -> DataFrame:
    """Detect level shifts and remove them cumulatively.

    At each row, ``jump`` is the mean of the ``window`` rows from it on minus the mean of
    the ``window`` rows before it (both complete). A row is a shift point when
    ``|jump|`` exceeds ``sigmas`` pooled sample standard deviations of those two windows
    (the local noise, so earlier shifts do not inflate it) and is the largest within
    ``window`` rows on either side (earliest on ties); the ``max_shifts``
    largest points are kept. ``adjusted`` subtracts every earlier-or-equal shift's jump.
    Columns: ``meter_id, ts, value, jump, is_shift, shift, adjusted``.
    """
    found = with_series_columns(prepared, "jump double, is_shift boolean, shift double",
                                lambda values: _shift_columns(values, window, sigmas, max_shifts))
    return found.withColumn("adjusted", F.col("value") - F.col("shift"))


def run_level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts(read_prepared_series(spark, data_dir))


FILL_MISSING_VALUES_SQL = "WITH " + PREPARED_SERIES_CTE + r""",
g AS (
  SELECT meter_id, ts, clean_value AS v FROM grid_values
  QUALIFY count(clean_value) OVER (PARTITION BY meter_id) > 0
),
nb AS (
  SELECT *,
    last_value(CASE WHEN v IS NOT NULL THEN ts END IGNORE NULLS) OVER w_prev AS pt,
    last_value(v IGNORE NULLS) OVER w_prev AS pv,
    first_value(CASE WHEN v IS NOT NULL THEN ts END IGNORE NULLS) OVER w_next AS nt,
    first_value(v IGNORE NULLS) OVER w_next AS nv,
    avg(v) OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS roll,
    avg(v) OVER (PARTITION BY meter_id) AS mean
  FROM g
  WINDOW w_prev AS (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT meter_id, ts, m.method, coalesce(v, m.f) AS filled
FROM nb, LATERAL (VALUES
  ('ffill', pv), ('rolling_mean_24', roll), ('mean', mean), ('zero', 0.0),
  ('nearest', CASE WHEN pt IS NULL THEN nv WHEN nt IS NULL THEN pv
                   WHEN epoch(ts) - epoch(pt) <= epoch(nt) - epoch(ts) THEN pv ELSE nv END),
  ('time', CASE WHEN pt IS NOT NULL AND nt IS NOT NULL AND nt > pt
                THEN pv + (nv - pv) * (epoch(ts) - epoch(pt)) / (epoch(nt) - epoch(pt))
                ELSE coalesce(pv, nv) END)) m(method, f)
"""

MAD_ANOMALY_REMOVAL_SQL = "WITH " + PREPARED_SERIES_CTE + r""",
d AS (SELECT *, abs(value - median(value) OVER (PARTITION BY meter_id)) AS dev FROM prepared_series),
m AS (SELECT *, median(dev) OVER (PARTITION BY meter_id) AS mad FROM d),
a AS (SELECT *, mad > 0 AND dev > 5 * mad AS is_anomaly FROM m)
SELECT meter_id, ts, value, is_anomaly,
       CASE WHEN is_anomaly THEN avg(CASE WHEN NOT is_anomaly THEN value END)
              OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
            ELSE value END AS filled
FROM a
"""

_YJ = ("CASE WHEN value >= 0 THEN (CASE WHEN l.lam = 0 THEN ln(value + 1) ELSE (pow(value + 1, l.lam) - 1) / l.lam END) "
       "ELSE (CASE WHEN l.lam = 2 THEN -ln(1 - value) ELSE -(pow(1 - value, 2 - l.lam) - 1) / (2 - l.lam) END) END")

POWER_TRANSFORM_SQL = "WITH " + PREPARED_SERIES_CTE + r""",
lams AS (SELECT -2.0 + 0.5 * k AS lam FROM range(0, 9) r(k)),
ll AS (
  SELECT p.meter_id, l.lam,
         -(count(*) / 2.0) * ln(greatest(var_pop(""" + _YJ + r"""), 1e-300)) + (l.lam - 1) * sum(sign(value) * ln(abs(value) + 1)) AS ll,
         max(value) = min(value) AS constant
  FROM prepared_series p, lams l GROUP BY p.meter_id, l.lam
),
best AS (
  SELECT meter_id, CASE WHEN constant THEN 1.0 ELSE lam END AS lam FROM ll
  QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY ll DESC, abs(lam - 1), lam) = 1
)
SELECT p.meter_id, p.ts, CAST(l.lam AS DOUBLE) AS lambda, CAST(""" + _YJ + r""" AS DOUBLE) AS transformed
FROM prepared_series p JOIN best l USING (meter_id)
"""

BANDPASS_FILTER_SQL = "WITH " + PREPARED_SERIES_CTE + r""",
ps AS (SELECT meter_id, ts, value, row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS pos,
              count(*) OVER (PARTITION BY meter_id) AS n FROM prepared_series),
raw_w AS (
  SELECT j, CASE WHEN j = 0 THEN (2 * pi() / 4 - 2 * pi() / 28) / pi()
                 ELSE (sin(abs(j) * 2 * pi() / 4) - sin(abs(j) * 2 * pi() / 28)) / (pi() * abs(j)) END AS b
  FROM range(-12, 13) r(j)
),
wts AS (SELECT j, b - avg(b) OVER () AS b FROM raw_w)
SELECT a.meter_id, a.ts,
       CASE WHEN a.pos > 12 AND a.pos <= a.n - 12 THEN sum(w.b * c.value) END AS cycle
FROM ps a JOIN wts w ON TRUE JOIN ps c ON c.meter_id = a.meter_id AND c.pos = a.pos + w.j
GROUP BY a.meter_id, a.ts, a.pos, a.n
"""
