"""Backtest origins, weekly refits and their trailing training windows.

Origins run every 6 hours from 2016-02-01; 28 consecutive origins (one week) share a
fit. A fit trains on the 31 days before its first origin.

Training-window statistics are built from per-(meter, UTC day) partial sums. Fit
origins fall on UTC midnights, so every window is a whole number of days: each day
bucket is copied to the at most five fits it feeds, instead of copying every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.operators.prepare import PREPARED_SERIES_CTE, read_prepared_series

DAY = 86400
#: Spacing of forecast origins and origins per weekly refit.
ORIGIN_EVERY = 6 * 3600
ORIGINS_PER_FIT = 28
FIT_EVERY = ORIGIN_EVERY * ORIGINS_PER_FIT
#: Training window length before each fit origin.
TRAIN_WINDOW = 31 * DAY
FIRST_ORIGIN = dt.datetime(2016, 2, 1)
LAST_ORIGIN = dt.datetime(2016, 12, 31, 18, 0)
FIRST_ORIGIN_S = int((FIRST_ORIGIN - dt.datetime(1970, 1, 1)).total_seconds())
LAST_ORIGIN_S = int((LAST_ORIGIN - dt.datetime(1970, 1, 1)).total_seconds())


def meter_spans(prepared: DataFrame) -> DataFrame:
    """First and last prepared instant and step per meter."""
    return prepared.groupBy("meter_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                            F.first("step_seconds").alias("step_seconds"))


def origin_schedule(prepared: DataFrame) -> DataFrame:
    """Origins per meter with a prepared row on or after the first origin."""
    spans = meter_spans(prepared).filter(F.col("last_ts") >= F.lit(FIRST_ORIGIN))
    end = F.least(F.unix_seconds("last_ts"), F.lit(LAST_ORIGIN_S))
    n = F.floor((end - FIRST_ORIGIN_S) / ORIGIN_EVERY)
    o = spans.select("meter_id", "first_ts",
                     F.explode(F.sequence(F.lit(0), n.cast("int"))).alias("origin_no"))
    fit_id = F.floor(F.col("origin_no") / ORIGINS_PER_FIT).cast("int")
    return o.select(
        "meter_id",
        F.timestamp_seconds(F.lit(FIRST_ORIGIN_S) + F.col("origin_no") * ORIGIN_EVERY).alias("origin_ts"),
        F.col("origin_no").cast("int"), fit_id.alias("fit_id"),
        F.timestamp_seconds(F.lit(FIRST_ORIGIN_S) + fit_id * FIT_EVERY).alias("fit_origin"),
        (F.col("first_ts") < F.timestamp_seconds(F.lit(FIRST_ORIGIN_S) + F.col("origin_no") * ORIGIN_EVERY))
        .alias("has_history"))


def run_backtest_origin_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_schedule(read_prepared_series(spark, data_dir))


def meter_fits(prepared: DataFrame) -> DataFrame:
    """Fit ids per meter: fits whose first origin is in that meter's schedule."""
    spans = meter_spans(prepared).filter(F.col("last_ts") >= F.lit(FIRST_ORIGIN))
    end = F.least(F.unix_seconds("last_ts"), F.lit(LAST_ORIGIN_S))
    last_fit = F.floor((end - FIRST_ORIGIN_S) / FIT_EVERY).cast("int")
    return spans.select("meter_id", last_fit.alias("last_fit"))


def fits_covering(ts_seconds, last_fit):
    """Range of fit ids whose window [fit_origin - 31 d, fit_origin) holds the instant."""
    u = ts_seconds - FIRST_ORIGIN_S
    k_min = F.greatest(F.floor(u / FIT_EVERY) + 1, F.lit(0)).cast("int")
    k_max = F.least(F.floor((u + TRAIN_WINDOW) / FIT_EVERY), last_fit).cast("int")
    return k_min, k_max


def training_window_stats(prepared: DataFrame) -> DataFrame:
    """Size, bounds, mean and least-squares trend of each fit's trailing 31-day window.

    x is days since the first origin; slope and intercept come from the sums
    n, Σx, Σy, Σxy, Σx² (mergeable), and the intercept is moved to the window's first row.
    """
    x = (F.unix_seconds("ts") - FIRST_ORIGIN_S) / float(DAY)
    daily = (prepared.withColumn("day", F.floor((F.unix_seconds("ts") - FIRST_ORIGIN_S) / DAY))
             .groupBy("meter_id", "day").agg(
                 F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum("value").alias("sy"),
                 F.sum(x * F.col("value")).alias("sxy"), F.sum(x * x).alias("sxx"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    fits = meter_fits(prepared)
    k_min, k_max = fits_covering(F.col("day") * DAY + FIRST_ORIGIN_S, F.col("last_fit"))
    per_fit = (daily.join(fits, "meter_id")
               .withColumn("k_min", k_min).withColumn("k_max", k_max)
               .filter(F.col("k_min") <= F.col("k_max"))
               .withColumn("fit_id", F.explode(F.sequence("k_min", "k_max"))))
    g = per_fit.groupBy("meter_id", "fit_id").agg(
        F.sum("n").alias("n_rows"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    n = F.col("n_rows")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((n > 1) & (den != 0), (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    x_first = (F.unix_seconds("first_ts") - FIRST_ORIGIN_S) / float(DAY)
    mean_y = F.col("sy") / n
    mean_x = F.col("sx") / n
    return g.select(
        "meter_id",
        F.timestamp_seconds(F.lit(FIRST_ORIGIN_S) + F.col("fit_id") * FIT_EVERY).alias("fit_origin"),
        "n_rows", "first_ts", "last_ts", mean_y.alias("mean_kw"),
        slope.alias("slope_kw_per_day"),
        F.coalesce(mean_y - slope * (mean_x - x_first), mean_y).alias("intercept_kw"))


def run_training_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_window_stats(read_prepared_series(spark, data_dir))


def training_window_rows(prepared: DataFrame) -> DataFrame:
    """Rows of every fit's training window: ``meter_id, fit_id, fit_origin, ts, value, step_seconds``."""
    fits = meter_fits(prepared)
    k_min, k_max = fits_covering(F.unix_seconds("ts"), F.col("last_fit"))
    return (prepared.join(fits, "meter_id")
            .withColumn("k_min", k_min).withColumn("k_max", k_max)
            .filter(F.col("k_min") <= F.col("k_max"))
            .withColumn("fit_id", F.explode(F.sequence("k_min", "k_max")))
            .withColumn("fit_origin", F.timestamp_seconds(F.lit(FIRST_ORIGIN_S) + F.col("fit_id") * FIT_EVERY))
            .select("meter_id", "fit_id", "fit_origin", "ts", "value", "step_seconds"))


def aged_rows(prepared: DataFrame, decay: float = 3.0) -> DataFrame:
    """Training-window rows with their rank ``pos`` and their weights ``linear_w`` and ``exp_w``.

    The window is a contiguous piece of a gap-free grid, so the rank is arithmetic on
    the instant and only the window's first instant and size are needed.
    """
    rows = training_window_rows(prepared)
    w = Window.partitionBy("meter_id", "fit_id")
    pos = ((F.unix_seconds("ts") - F.unix_seconds(F.min("ts").over(w))) / F.col("step_seconds") + 1).cast("int")
    n = F.count(F.lit(1)).over(w)
    return (rows.withColumn("pos", pos).withColumn("n", n)
            .select("meter_id", "fit_origin", "ts", "value", "pos",
                    (F.col("pos") / F.col("n")).alias("linear_w"),
                    F.exp(-decay * (F.col("n") - F.col("pos")) / F.col("n")).alias("exp_w")))


def sample_age_weights(prepared: DataFrame, decay: float = 3.0) -> DataFrame:
    """Linear and exponential age weights of each training-window row."""
    return aged_rows(prepared, decay).drop("value")


def age_weight_comparison(prepared: DataFrame) -> DataFrame:
    """Errors per meter of daily-profile forecasts without weights, and with either kind of age weight.

    The profile of a fit is the weighted mean at each time of day in its training window.
    """
    time_of_day = (F.unix_seconds("ts") % DAY).alias("tod")
    weights = {"none": F.lit(1.0), "linear": F.col("linear_w"), "exponential": F.col("exp_w")}
    profiles = aged_rows(prepared).groupBy("meter_id", "fit_origin", time_of_day).agg(
        *[(F.sum(w * F.col("value")) / F.sum(w)).alias(name) for name, w in weights.items()])
    fit = F.floor((F.unix_seconds("ts") - FIRST_ORIGIN_S) / FIT_EVERY)
    test = (prepared.filter((F.col("ts") >= F.lit(FIRST_ORIGIN)) & (F.col("ts") < F.lit(dt.datetime(2017, 1, 1))))
            .select("meter_id", "value", time_of_day,
                    F.timestamp_seconds(F.lit(FIRST_ORIGIN_S) + fit * FIT_EVERY).alias("fit_origin")))
    kinds = F.explode(F.array(*[F.struct(F.lit(name).alias("weighting"), (F.col("value") - F.col(name)).alias("e"))
                                for name in weights]))
    errors = (test.join(profiles, ["meter_id", "fit_origin", "tod"]).select("meter_id", kinds.alias("x"))
              .groupBy("meter_id", "x.weighting")
              .agg(F.count(F.lit(1)).alias("n_points"), F.sqrt(F.avg(F.col("x.e") ** 2)).alias("rmse"),
                   F.avg(F.abs("x.e")).alias("mae")))
    return errors.withColumns({c: F.when(F.col(c) < 1e-9, 0.0).otherwise(F.col(c)) for c in ("rmse", "mae")})


def run_age_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_weight_comparison(read_prepared_series(spark, data_dir))


def run_sample_age_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_age_weights(read_prepared_series(spark, data_dir))


SCHEDULE_CTE = PREPARED_SERIES_CTE + r""",
spans AS (
  SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts FROM prepared_series GROUP BY meter_id
  HAVING max(ts) >= TIMESTAMP '2016-02-01'
),
origins AS (
  SELECT s.meter_id, s.first_ts, CAST(i.origin_no AS INT) AS origin_no,
         TIMESTAMP '2016-02-01' + to_seconds(i.origin_no * 21600) AS origin_ts
  FROM spans s, range(0, 1400) i(origin_no)
  WHERE TIMESTAMP '2016-02-01' + to_seconds(i.origin_no * 21600) <= s.last_ts
    AND TIMESTAMP '2016-02-01' + to_seconds(i.origin_no * 21600) <= TIMESTAMP '2016-12-31 18:00:00'
),
fits AS (
  SELECT DISTINCT meter_id, origin_no // 28 AS fit_id,
         TIMESTAMP '2016-02-01' + to_seconds((origin_no // 28) * 604800) AS fit_origin
  FROM origins
),
window_rows AS (
  SELECT f.meter_id, f.fit_origin, p.ts, p.value
  FROM fits f JOIN prepared_series p
    ON p.meter_id = f.meter_id AND p.ts >= f.fit_origin - INTERVAL 31 DAY AND p.ts < f.fit_origin
)
"""

BACKTEST_ORIGIN_SCHEDULE_SQL = "WITH " + SCHEDULE_CTE + r"""
SELECT meter_id, origin_ts, origin_no, CAST(origin_no // 28 AS INT) AS fit_id,
       TIMESTAMP '2016-02-01' + to_seconds((origin_no // 28) * 604800) AS fit_origin,
       first_ts < origin_ts AS has_history
FROM origins
"""

TRAINING_WINDOW_STATS_SQL = "WITH " + SCHEDULE_CTE + r""",
xs AS (
  SELECT meter_id, fit_origin, ts, value,
         (epoch(ts) - epoch(min(ts) OVER (PARTITION BY meter_id, fit_origin))) / 86400.0 AS x
  FROM window_rows
)
SELECT meter_id, fit_origin, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(value) AS mean_kw,
       CASE WHEN count(*) > 1 THEN regr_slope(value, x) END AS slope_kw_per_day,
       CASE WHEN count(*) > 1 THEN regr_intercept(value, x) ELSE avg(value) END AS intercept_kw
FROM xs GROUP BY meter_id, fit_origin
"""

SAMPLE_AGE_WEIGHTS_SQL = "WITH " + SCHEDULE_CTE + r""",
ranked AS (
  SELECT meter_id, fit_origin, ts,
         row_number() OVER (PARTITION BY meter_id, fit_origin ORDER BY ts) AS pos,
         count(*) OVER (PARTITION BY meter_id, fit_origin) AS n
  FROM window_rows
)
SELECT meter_id, fit_origin, ts, CAST(pos AS INT) AS pos, pos / n AS linear_w,
       exp(-3.0 * (n - pos) / n) AS exp_w
FROM ranked
"""

AGE_WEIGHT_COMPARISON_SQL = "WITH " + SCHEDULE_CTE + r""",
ranked AS (
  SELECT meter_id, fit_origin, value, CAST(ts AS TIME) AS tod,
         row_number() OVER (PARTITION BY meter_id, fit_origin ORDER BY ts) AS pos,
         count(*) OVER (PARTITION BY meter_id, fit_origin) AS n
  FROM window_rows
),
profiles AS (
  SELECT meter_id, fit_origin, tod, avg(value) AS "none", sum(value * pos) / sum(pos) AS linear,
         sum(value * exp(-3.0 * (n - pos) / n)) / sum(exp(-3.0 * (n - pos) / n)) AS exponential
  FROM ranked GROUP BY meter_id, fit_origin, tod
),
errors AS (
  SELECT p.meter_id, w.weighting, p.value - w.yhat AS e
  FROM prepared_series p
  JOIN profiles f ON f.meter_id = p.meter_id AND f.tod = CAST(p.ts AS TIME)
   AND f.fit_origin <= p.ts AND f.fit_origin > p.ts - INTERVAL 7 DAY,
  LATERAL (VALUES ('none', f."none"), ('linear', f.linear), ('exponential', f.exponential)) w(weighting, yhat)
  WHERE p.ts >= TIMESTAMP '2016-02-01' AND p.ts < TIMESTAMP '2017-01-01'
)
SELECT meter_id, weighting, count(*) AS n_points,
       CASE WHEN sqrt(avg(e * e)) < 1e-9 THEN 0 ELSE sqrt(avg(e * e)) END AS rmse,
       CASE WHEN avg(abs(e)) < 1e-9 THEN 0 ELSE avg(abs(e)) END AS mae
FROM errors GROUP BY meter_id, weighting
"""
