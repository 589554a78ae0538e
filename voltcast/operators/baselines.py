"""Closed-form forecasts fitted on January 2016 and their validation on the following data.

All baselines share one frame: a meter's January rows numbered ``pos = 1..n`` and the
next ``H = 86400 / step`` grid instants after the last January row as targets. Each
model is a per-meter aggregate (or a per-(meter, phase) aggregate) joined to the target
rows, so the work is a few partial aggregations and one small join per model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.operators.prepare import PREPARED_SERIES_CTE, read_prepared_series
from voltcast.operators.splits import TEST_START, TRAIN_END, TRAIN_START, in_range, january_ranked

DAY = 86400
#: Theta of the theta method; the drift weight is ``1 - 1 / theta``.
THETA = 2.5
#: Smoothing factors searched by the theta method.
THETA_ALPHAS = tuple(round(0.1 * k, 1) for k in range(1, 10))
#: Hours ahead of the lag-table rows whose residuals give the intervals.
INTERVAL_HOURS = 6
#: Quantiles bounding the 95 % residual interval.
INTERVAL_QUANTILES = (0.025, 0.975)


def day_steps(step: Column) -> Column:
    """Grid steps per day."""
    return (F.lit(DAY) / step).cast("int")


def january_fit_frame(prepared: DataFrame) -> DataFrame:
    """January rows with ``pos`` (1..n), ``n``, ``day_len`` (steps per day) per meter."""
    return january_ranked(prepared).withColumn("day_len", day_steps(F.col("step_seconds")))


def january_summary(jan: DataFrame) -> DataFrame:
    """Per meter: ``n, day_len, step_seconds, last_ts, last_value``."""
    return jan.groupBy("meter_id").agg(
        F.first("n").alias("n"), F.first("day_len").alias("day_len"), F.first("step_seconds").alias("step_seconds"),
        F.max("ts").alias("last_ts"), F.max_by("value", "pos").alias("last_value"))


def forecast_targets(summary: DataFrame) -> DataFrame:
    """One row per meter and step ahead ``h = 1..day_len``: adds ``h`` and the target ``ts``."""
    return (summary.withColumn("h", F.explode(F.sequence(F.lit(1), F.col("day_len"))))
            .withColumn("ts", F.timestamp_seconds(F.unix_seconds("last_ts") + F.col("h") * F.col("step_seconds"))))


def last_value_forecast(prepared: DataFrame) -> DataFrame:
    """The last January value repeated over the next day."""
    t = forecast_targets(january_summary(january_fit_frame(prepared)))
    return t.select("meter_id", "ts", F.col("h").cast("int"), F.col("last_value").alias("yhat"))


def run_last_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_value_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))


def average_value_forecast(prepared: DataFrame) -> DataFrame:
    """Flat forecasts from the January mean, median and position-weighted mean."""
    jan = january_fit_frame(prepared)
    levels = jan.groupBy("meter_id").agg(
        F.avg("value").alias("mean"), F.percentile("value", 0.5).alias("median"),
        (F.sum(F.col("pos") * F.col("value")) / F.sum("pos")).alias("weighted_mean"))
    methods = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("yhat"))
                                  for m in ("mean", "median", "weighted_mean")]))
    t = forecast_targets(january_summary(jan)).join(levels, "meter_id")
    return (t.select("meter_id", "ts", F.col("h").cast("int"), methods.alias("m"))
            .select("meter_id", "ts", "h", "m.yhat", "m.method"))


def run_average_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_value_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))


def seasonal_naive_forecast(prepared: DataFrame) -> DataFrame:
    """Median of the January values at the same phase (position modulo steps per day)."""
    jan = january_fit_frame(prepared)
    medians = (jan.groupBy("meter_id", (F.col("pos") % F.col("day_len")).alias("phase"))
               .agg(F.percentile("value", 0.5).alias("yhat")))
    t = forecast_targets(january_summary(jan)).withColumn("phase", (F.col("n") + F.col("h")) % F.col("day_len"))
    return (t.join(medians, ["meter_id", "phase"], "left")
            .select("meter_id", "ts", F.col("h").cast("int"), "yhat"))


def run_seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_naive_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))


def january_line(jan: DataFrame) -> DataFrame:
    """Least-squares lines on position: ``a, b`` (with intercept) and ``b0`` (through the origin)."""
    one = F.col("n") == 1
    g = jan.groupBy("meter_id").agg(
        F.first("n").alias("n"), F.regr_slope("value", "pos").alias("_b"),
        F.avg("value").alias("_mv"), F.avg("pos").alias("_mp"),
        (F.sum(F.col("pos") * F.col("value")) / F.sum(F.col("pos") * F.col("pos"))).alias("_b0"))
    b = F.when(one, F.lit(0.0)).otherwise(F.coalesce(F.col("_b"), F.lit(0.0)))
    return g.select("meter_id", b.alias("b"), (F.col("_mv") - b * F.col("_mp")).alias("a"),
                    F.when(one, F.lit(0.0)).otherwise(F.col("_b0")).alias("b0"))


def linear_trend_forecast(prepared: DataFrame) -> DataFrame:
    """Trend lines extrapolated to positions ``n + h``; variants ``constant`` and ``origin``."""
    jan = january_fit_frame(prepared)
    t = forecast_targets(january_summary(jan)).join(january_line(jan), "meter_id")
    x = F.col("n") + F.col("h")
    variants = F.explode(F.array(
        F.struct(F.lit("constant").alias("variant"), (F.col("a") + F.col("b") * x).alias("yhat")),
        F.struct(F.lit("origin").alias("variant"), (F.col("b0") * x).alias("yhat"))))
    return (t.select("meter_id", "ts", F.col("h").cast("int"), variants.alias("v"))
            .select("meter_id", "ts", "h", "v.yhat", "v.variant"))


def run_linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_trend_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))


def ses_fold(values: Column, alpha: float) -> Column:
    """Simple exponential smoothing over an ordered array: struct of final level ``s`` and ``sse``.

    ``sse`` sums the squared one-step errors ``(v_i - S_{i-1})^2`` for ``i >= 2``.
    """
    a = F.lit(alpha)
    start = F.struct(values[0].alias("s"), F.lit(0.0).alias("sse"))
    return F.aggregate(
        F.slice(values, 2, F.size(values)), start,
        lambda acc, x: F.struct((a * x + (1 - a) * acc["s"]).alias("s"),
                                (acc["sse"] + (x - acc["s"]) * (x - acc["s"])).alias("sse")))


def theta_forecast(prepared: DataFrame, theta: float = THETA) -> DataFrame:
    """Theta method: exponentially smoothed January level plus a damped linear drift.

    A meter's January values (bounded by the month and the step) are gathered in time
    order once, and every smoothing factor is folded over that array JVM-side.
    """
    jan = january_fit_frame(prepared)
    series = jan.groupBy("meter_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "value"))), lambda r: r["value"]).alias("vals"))
    fits = F.array(*[F.struct(ses_fold(F.col("vals"), a)["sse"].alias("sse"), F.lit(a).alias("alpha"),
                              ses_fold(F.col("vals"), a)["s"].alias("level")) for a in THETA_ALPHAS])
    best = series.select("meter_id", F.array_min(fits).alias("best"))
    t = (forecast_targets(january_summary(jan)).join(january_line(jan), "meter_id")
         .join(best, "meter_id"))
    drift = 1.0 - 1.0 / theta
    return t.select("meter_id", "ts", F.col("h").cast("int"),
                    (F.col("best.level") + F.lit(drift) * F.col("b") * F.col("h")).alias("yhat"),
                    F.col("best.alpha").alias("alpha"))


def run_theta_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return theta_forecast(read_prepared_series(spark, data_dir, until=TRAIN_END))


def align_last_value(prepared: DataFrame) -> DataFrame:
    """Day-ago forecast of the next day shifted so that its first step equals the last January value."""
    t = forecast_targets(january_summary(january_fit_frame(prepared)))
    day_ago = prepared.select("meter_id", F.timestamp_seconds(F.unix_seconds("ts") + DAY).alias("ts"),
                              F.col("value").alias("raw"))
    raw = t.join(day_ago, ["meter_id", "ts"], "left")
    first = raw.filter(F.col("h") == 1).select("meter_id", (F.col("last_value") - F.col("raw")).alias("shift"))
    return (raw.join(first.filter(F.col("shift").isNotNull()), "meter_id")
            .select("meter_id", F.col("h").cast("int"), "raw", (F.col("raw") + F.col("shift")).alias("aligned")))


def run_align_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_last_value(read_prepared_series(spark, data_dir, until=TRAIN_END))


def align_last_diff(prepared: DataFrame, changes: int = 90, fade: int = 90) -> DataFrame:
    """Day-ago forecast whose first step moves no further from the last value than the series has done lately.

    The limit is the largest change of the last ``changes`` January values. What the first step exceeds it by is taken
    off, and less and less of it up to step ``fade``.
    """
    jan = january_fit_frame(prepared)
    change = F.abs(F.col("value") - F.lag("value").over(Window.partitionBy("meter_id").orderBy("pos")))
    limits = (jan.withColumn("change", change).where(F.col("pos") > F.col("n") - changes)
              .groupBy("meter_id").agg(F.coalesce(F.max("change"), F.lit(0.0)).alias("limit")))
    day_ago = prepared.select("meter_id", F.timestamp_seconds(F.unix_seconds("ts") + DAY).alias("ts"), F.col("value").alias("raw"))
    raw = forecast_targets(january_summary(jan)).join(day_ago, ["meter_id", "ts"], "left")
    jump = F.col("raw") - F.col("last_value")
    first = (raw.where("h = 1 AND raw IS NOT NULL").join(limits, "meter_id")
             .select("meter_id", (jump - F.greatest(-F.col("limit"), F.least(F.col("limit"), jump))).alias("excess")))
    left = F.greatest(F.lit(0.0), 1 - (F.col("h") - 1) / fade)
    return raw.join(first, "meter_id").select("meter_id", F.col("h").cast("int"), "raw", (F.col("raw") - F.col("excess") * left).alias("aligned"))


def run_align_last_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_last_diff(read_prepared_series(spark, data_dir, until=TRAIN_END))


def backtest_without_retrain(prepared: DataFrame) -> DataFrame:
    """Mean January daily profile (by UTC time of day) validated against every February instant."""
    phase = (F.unix_seconds("ts") % DAY).alias("phase")
    profile = (prepared.filter(in_range("ts", TRAIN_START, TRAIN_END))
               .groupBy("meter_id", phase).agg(F.avg("value").alias("predicted")))
    feb_end = TEST_START.replace(month=3)
    feb = prepared.filter(in_range("ts", TEST_START, feb_end)).select("meter_id", "ts", "value", phase)
    return (feb.join(profile, ["meter_id", "phase"], "left")
            .select("meter_id", "ts", F.col("value").alias("actual"), "predicted",
                    F.abs(F.col("value") - F.col("predicted")).alias("abs_error")))


def run_backtest_without_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_without_retrain(read_prepared_series(spark, data_dir, until=TEST_START.replace(month=3)))


def residual_prediction_intervals(prepared: DataFrame, hours: int = INTERVAL_HOURS) -> DataFrame:
    """Quantiles of day-ago residuals per meter and step ahead, over January lag-table targets.

    A lag-table row (anchor ``a``, step ``h``) exists when ``a`` has ``2d`` earlier rows and
    ``hours`` of later rows (``d`` = steps per day). Its residual depends only on the target,
    so each January target is paired with the steps ``h`` whose anchor ``target - h`` is
    valid, without building the lag arrays.
    """
    w_rows = prepared.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_all"), F.min("ts").alias("first_ts"))
    day_ago = prepared.select("meter_id", F.timestamp_seconds(F.unix_seconds("ts") + DAY).alias("ts"),
                              F.col("value").alias("day_ago"))
    d = day_steps(F.col("step_seconds"))
    horizon = (F.lit(hours * 3600) / F.col("step_seconds")).cast("int")
    targets = (prepared.filter(in_range("ts", TRAIN_START, TRAIN_END)).join(w_rows, "meter_id")
               .withColumn("pos", ((F.unix_seconds("ts") - F.unix_seconds("first_ts"))
                                   / F.col("step_seconds") + 1).cast("long"))
               .withColumn("d", d).withColumn("Hs", horizon)
               .withColumn("h", F.explode(F.sequence(F.lit(1), F.col("Hs"))))
               .withColumn("anchor", F.col("pos") - F.col("h"))
               .filter((F.col("anchor") >= 2 * F.col("d") + 1) & (F.col("anchor") <= F.col("n_all") - F.col("Hs"))))
    res = (targets.join(day_ago, ["meter_id", "ts"], "left")
           .select("meter_id", "h", (F.col("value") - F.col("day_ago")).alias("r"))
           .filter(F.col("r").isNotNull()))
    q = F.percentile("r", list(INTERVAL_QUANTILES))
    return (res.groupBy("meter_id", "h").agg(F.count(F.lit(1)).alias("n"), q.alias("q"),
                                              F.stddev_samp("r").alias("sd"))
            .select("meter_id", F.col("h").cast("int"), "n", F.col("q")[0].alias("q_lo"),
                    F.col("q")[1].alias("q_hi"), "sd"))


def run_residual_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_prediction_intervals(read_prepared_series(spark, data_dir, until=TRAIN_END + dt.timedelta(days=1)))


_JANUARY = "WITH " + PREPARED_SERIES_CTE + r""",
jan AS (
  SELECT meter_id, ts, value, step_seconds, row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS pos,
         count(*) OVER (PARTITION BY meter_id) AS n, 86400 // step_seconds AS day_len
  FROM prepared_series WHERE ts >= TIMESTAMP '2016-01-01' AND ts < TIMESTAMP '2016-02-01'
),
summ AS (
  SELECT meter_id, any_value(n) AS n, any_value(day_len) AS day_len, any_value(step_seconds) AS step,
         max(ts) AS last_ts, arg_max(value, pos) AS last_value
  FROM jan GROUP BY meter_id
),
targets AS (
  SELECT s.*, CAST(h.h AS INT) AS h, s.last_ts + to_seconds(h.h * s.step) AS ts
  FROM summ s, LATERAL (SELECT unnest(range(1, s.day_len + 1)) AS h) h
)
"""

LAST_VALUE_FORECAST_SQL = _JANUARY + "SELECT meter_id, ts, h, last_value AS yhat FROM targets"

AVERAGE_VALUE_FORECAST_SQL = _JANUARY + r""",
lv AS (SELECT meter_id, avg(value) AS mean, median(value) AS median, sum(pos * value) / sum(pos) AS wmean
       FROM jan GROUP BY meter_id)
SELECT t.meter_id, t.ts, t.h, m.yhat, m.method
FROM targets t JOIN lv USING (meter_id),
     LATERAL (VALUES ('mean', lv.mean), ('median', lv.median), ('weighted_mean', lv.wmean)) m(method, yhat)
"""

SEASONAL_NAIVE_FORECAST_SQL = _JANUARY + r""",
med AS (SELECT meter_id, pos % day_len AS phase, median(value) AS yhat FROM jan GROUP BY meter_id, pos % day_len)
SELECT t.meter_id, t.ts, t.h, m.yhat
FROM targets t LEFT JOIN med m ON m.meter_id = t.meter_id AND m.phase = (t.n + t.h) % t.day_len
"""

_LINE = r""",
line AS (
  SELECT meter_id, any_value(n) AS n,
         CASE WHEN any_value(n) = 1 THEN 0.0 ELSE coalesce(regr_slope(value, pos), 0) END AS b,
         avg(value) AS mv, avg(pos) AS mp,
         CASE WHEN any_value(n) = 1 THEN 0.0 ELSE sum(pos * value) / sum(pos * pos) END AS b0
  FROM jan GROUP BY meter_id
)
"""

LINEAR_TREND_FORECAST_SQL = _JANUARY + _LINE + r"""
SELECT t.meter_id, t.ts, t.h, v.yhat, v.variant
FROM targets t JOIN line l USING (meter_id),
     LATERAL (VALUES ('constant', l.mv - l.b * l.mp + l.b * (t.n + t.h)), ('origin', l.b0 * (t.n + t.h))) v(variant, yhat)
"""

THETA_FORECAST_SQL = "WITH RECURSIVE " + _JANUARY[len("WITH "):] + _LINE + r""",
alphas AS (SELECT CAST(a / 10.0 AS DOUBLE) AS alpha FROM range(1, 10) r(a)),
ses AS (
  SELECT j.meter_id, a.alpha, j.pos, j.value AS s, CAST(0 AS DOUBLE) AS sse
  FROM jan j, alphas a WHERE j.pos = 1
  UNION ALL
  SELECT s.meter_id, s.alpha, j.pos, s.alpha * j.value + (1 - s.alpha) * s.s, s.sse + (j.value - s.s) ^ 2
  FROM ses s JOIN jan j ON j.meter_id = s.meter_id AND j.pos = s.pos + 1
),
best AS (
  SELECT s.meter_id, s.alpha, s.s AS level
  FROM ses s JOIN summ m ON m.meter_id = s.meter_id AND s.pos = m.n
  QUALIFY row_number() OVER (PARTITION BY s.meter_id ORDER BY s.sse, s.alpha) = 1
)
SELECT t.meter_id, t.ts, t.h, b.level + 0.6 * l.b * t.h AS yhat, b.alpha
FROM targets t JOIN line l USING (meter_id) JOIN best b USING (meter_id)
"""

ALIGN_LAST_VALUE_SQL = _JANUARY + r""",
raw AS (
  SELECT t.meter_id, t.h, t.last_value, p.value AS raw
  FROM targets t LEFT JOIN prepared_series p ON p.meter_id = t.meter_id AND p.ts = t.ts - INTERVAL 1 DAY
),
sh AS (SELECT meter_id, last_value - raw AS shift FROM raw WHERE h = 1 AND raw IS NOT NULL)
SELECT r.meter_id, r.h, r.raw, r.raw + sh.shift AS aligned FROM raw r JOIN sh USING (meter_id)
"""

ALIGN_LAST_DIFF_SQL = _JANUARY + r""",
raw AS (
  SELECT t.meter_id, t.h, t.last_value, p.value AS raw
  FROM targets t LEFT JOIN prepared_series p ON p.meter_id = t.meter_id AND p.ts = t.ts - INTERVAL 1 DAY
),
moves AS (SELECT meter_id, pos, n, abs(value - lag(value) OVER (PARTITION BY meter_id ORDER BY pos)) AS change FROM jan),
lim AS (SELECT meter_id, coalesce(max(change) FILTER (WHERE pos > n - 90), 0) AS lim FROM moves GROUP BY meter_id),
ex AS (
  SELECT meter_id, CASE WHEN raw - last_value > lim THEN raw - last_value - lim
                        WHEN raw - last_value < -lim THEN raw - last_value + lim ELSE 0 END AS excess
  FROM raw JOIN lim USING (meter_id) WHERE h = 1 AND raw IS NOT NULL
)
SELECT meter_id, h, raw, raw - excess * greatest(0, 1 - (h - 1) / 90) AS aligned FROM raw JOIN ex USING (meter_id)
"""

BACKTEST_WITHOUT_RETRAIN_SQL = "WITH " + PREPARED_SERIES_CTE + r""",
prof AS (
  SELECT meter_id, epoch(ts)::BIGINT % 86400 AS phase, avg(value) AS predicted
  FROM prepared_series WHERE ts >= TIMESTAMP '2016-01-01' AND ts < TIMESTAMP '2016-02-01'
  GROUP BY ALL
)
SELECT p.meter_id, p.ts, p.value AS actual, f.predicted, abs(p.value - f.predicted) AS abs_error
FROM prepared_series p LEFT JOIN prof f ON f.meter_id = p.meter_id AND f.phase = epoch(p.ts)::BIGINT % 86400
WHERE p.ts >= TIMESTAMP '2016-02-01' AND p.ts < TIMESTAMP '2016-03-01'
"""

RESIDUAL_PREDICTION_INTERVALS_SQL = "WITH " + PREPARED_SERIES_CTE + r""",
ps AS (
  SELECT meter_id, ts, value, step_seconds, row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS pos,
         count(*) OVER (PARTITION BY meter_id) AS n_all, 86400 // step_seconds AS d, 21600 // step_seconds AS hs
  FROM prepared_series
),
lag_rows AS (
  SELECT a.meter_id, h.h, a.ts + to_seconds(h.h * a.step_seconds) AS target_ts
  FROM ps a, LATERAL (SELECT unnest(range(1, a.hs + 1)) AS h) h
  WHERE a.pos >= 2 * a.d + 1 AND a.pos <= a.n_all - a.hs
),
res AS (
  SELECT l.meter_id, l.h, t.value - y.value AS r
  FROM lag_rows l JOIN prepared_series t ON t.meter_id = l.meter_id AND t.ts = l.target_ts
  LEFT JOIN prepared_series y ON y.meter_id = l.meter_id AND y.ts = l.target_ts - INTERVAL 1 DAY
  WHERE l.target_ts >= TIMESTAMP '2016-01-01' AND l.target_ts < TIMESTAMP '2016-02-01'
)
SELECT meter_id, CAST(h AS INT) AS h, count(r) AS n, quantile_cont(r, 0.025) AS q_lo, quantile_cont(r, 0.975) AS q_hi,
       stddev_samp(r) AS sd
FROM res WHERE r IS NOT NULL GROUP BY meter_id, h
"""
