"""Train / test splits of prepared series: calendar, fractional, tail hold-out, backward folds.

The prepared series is gap-free, so a row's rank inside a meter is arithmetic on its
instant: ``(ts - first_ts) / step + 1``. Ranks therefore need only a per-meter
aggregate over the partition, not a sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.operators.prepare import PREPARED_SERIES_CTE, read_prepared_series
from voltcast.operators.resample import HOURLY_MEAN_RESAMPLE_SQL, hourly_mean
from voltcast.sources.readings import CLEAN_READINGS_CTE, read_clean_readings

#: Training month and test period of the 2016 evaluation (UTC, end exclusive).
TRAIN_START = dt.datetime(2016, 1, 1)
TRAIN_END = dt.datetime(2016, 2, 1)
TEST_START = dt.datetime(2016, 2, 1)
TEST_END = dt.datetime(2017, 1, 1)


def in_range(col: str, start: dt.datetime, end: dt.datetime):
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def calendar_split(prepared: DataFrame) -> DataFrame:
    """Counts per meter of January training, February-December test and other rows."""
    train = in_range("ts", TRAIN_START, TRAIN_END)
    test = in_range("ts", TEST_START, TEST_END)
    g = prepared.groupBy("meter_id").agg(
        F.count_if(train).alias("n_train"), F.count_if(test).alias("n_test"),
        F.count_if(~train & ~test).alias("n_outside"),
        F.max(F.when(train, F.col("ts"))).alias("train_end"),
        F.min(F.when(test, F.col("ts"))).alias("test_start"))
    status = (F.when((F.col("n_train") > 0) & (F.col("n_test") > 0), "ok")
              .when(F.col("n_train") == 0, "no_train").otherwise("no_test"))
    return g.withColumn("status", status)


def run_calendar_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_split(read_prepared_series(spark, data_dir))


def january_ranked(prepared: DataFrame) -> DataFrame:
    """January rows with ``pos`` (1-based rank) and ``n`` (January rows of the meter)."""
    jan = prepared.filter(in_range("ts", TRAIN_START, TRAIN_END))
    w = Window.partitionBy("meter_id")
    first = F.min("ts").over(w)
    return (jan.withColumn("n", F.count(F.lit(1)).over(w))
            .withColumn("pos", ((F.unix_seconds("ts") - F.unix_seconds(first)) / F.col("step_seconds") + 1)
                        .cast("long")))


def fractional_split(prepared: DataFrame, share: float = 0.8) -> DataFrame:
    """January rows labelled ``train`` / ``validation``: first 80 %, at least one day validated."""
    r = january_ranked(prepared)
    day = (F.lit(86400) / F.col("step_seconds")).cast("long")
    c0 = F.floor(F.col("n") * F.lit(share))
    cut = F.when(F.col("n") - c0 < day, F.col("n") - day).otherwise(c0)
    return (r.withColumn("cut", cut).filter(F.col("cut") >= 1)
            .select("meter_id", "ts",
                    F.when(F.col("pos") <= F.col("cut"), "train").otherwise("validation").alias("role")))


def fractional_split_status(prepared: DataFrame, share: float = 0.8) -> DataFrame:
    """Per meter with January rows: ``ok`` or ``too_short`` when the cut leaves no training row."""
    r = january_ranked(prepared).groupBy("meter_id").agg(F.first("n").alias("n"),
                                                         F.first("step_seconds").alias("step_seconds"))
    day = (F.lit(86400) / F.col("step_seconds")).cast("long")
    c0 = F.floor(F.col("n") * F.lit(share))
    cut = F.when(F.col("n") - c0 < day, F.col("n") - day).otherwise(c0)
    return r.select("meter_id", F.when(cut >= 1, "ok").otherwise("too_short").alias("status"))


def run_fractional_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fractional_split(read_prepared_series(spark, data_dir, until=TRAIN_END))


def tail_holdout(hourly: DataFrame, k: int = 24) -> DataFrame:
    """Last ``k`` hourly means per meter as ``holdout``, the rest ``train``."""
    w = Window.partitionBy("meter_id").orderBy(F.col("hour_start").desc())
    return (hourly.withColumn("rk", F.row_number().over(w))
            .select("meter_id", "hour_start", "mean_kw",
                    F.when(F.col("rk") <= k, "holdout").otherwise("train").alias("role")))


def run_tail_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return tail_holdout(hourly_mean(read_clean_readings(spark, data_dir)))


def backward_folds(prepared: DataFrame, horizon: int = 24, num_validations: int = 2,
                   drop_most_recent: int = 0) -> DataFrame:
    """Rows of each backward validation fold: ``meter_id, fold, ts, role``.

    Fold k holds out rows N-D-(k+1)H+1 .. N-D-kH and trains on all rows before it;
    folds with fewer than H training rows are left out. Each row is emitted once per
    fold that uses it, which is the size of the output itself.
    """
    w = Window.partitionBy("meter_id")
    ranked = (prepared
              .withColumn("n_rows", F.count(F.lit(1)).over(w))
              .withColumn("pos", ((F.unix_seconds("ts") - F.unix_seconds(F.min("ts").over(w)))
                                  / F.col("step_seconds") + 1).cast("long")))
    last = F.col("n_rows") - drop_most_recent
    folds = F.array(*[F.lit(k) for k in range(num_validations + 1)])
    exploded = ranked.filter(F.col("pos") <= last).select("*", F.explode(folds).alias("fold"))
    hold_start = last - (F.col("fold") + 1) * horizon + 1
    hold_end = last - F.col("fold") * horizon
    return (exploded.filter((hold_start - 1 >= horizon) & (F.col("pos") <= hold_end))
            .select("meter_id", F.col("fold").cast("int"), "ts",
                    F.when(F.col("pos") >= hold_start, "holdout").otherwise("train").alias("role"),
                    "value", "pos", "step_seconds"))


def run_drop_recent_and_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    return backward_folds(read_prepared_series(spark, data_dir)).select("meter_id", "fold", "ts", "role")


CALENDAR_SPLIT_SQL = "WITH " + PREPARED_SERIES_CTE + r"""
SELECT meter_id,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2016-01-01' AND ts < TIMESTAMP '2016-02-01') AS n_train,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2016-02-01' AND ts < TIMESTAMP '2017-01-01') AS n_test,
       count(*) FILTER (WHERE ts < TIMESTAMP '2016-01-01' OR ts >= TIMESTAMP '2017-01-01') AS n_outside,
       max(ts) FILTER (WHERE ts >= TIMESTAMP '2016-01-01' AND ts < TIMESTAMP '2016-02-01') AS train_end,
       min(ts) FILTER (WHERE ts >= TIMESTAMP '2016-02-01' AND ts < TIMESTAMP '2017-01-01') AS test_start,
       CASE WHEN n_train > 0 AND n_test > 0 THEN 'ok' WHEN n_train = 0 THEN 'no_train' ELSE 'no_test' END AS status
FROM prepared_series GROUP BY meter_id
"""

FRACTIONAL_VALIDATION_SPLIT_SQL = "WITH " + PREPARED_SERIES_CTE + r""",
jan AS (
  SELECT meter_id, ts, step_seconds,
         row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS pos,
         count(*) OVER (PARTITION BY meter_id) AS n
  FROM prepared_series WHERE ts >= TIMESTAMP '2016-01-01' AND ts < TIMESTAMP '2016-02-01'
),
cuts AS (
  SELECT *, CASE WHEN n - floor(0.8 * n) < 86400 // step_seconds THEN n - 86400 // step_seconds
                 ELSE floor(0.8 * n) END AS cut
  FROM jan
)
SELECT meter_id, ts, CASE WHEN pos <= cut THEN 'train' ELSE 'validation' END AS role
FROM cuts WHERE cut >= 1
"""

TAIL_HOLDOUT_SPLIT_SQL = ("WITH hourly AS (" + HOURLY_MEAN_RESAMPLE_SQL + r""")
SELECT meter_id, hour_start, mean_kw,
       CASE WHEN row_number() OVER (PARTITION BY meter_id ORDER BY hour_start DESC) <= 24
            THEN 'holdout' ELSE 'train' END AS role
FROM hourly
""")

DROP_RECENT_AND_FOLD_SQL = "WITH " + PREPARED_SERIES_CTE + r""",
ranked AS (
  SELECT meter_id, ts, row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS pos,
         count(*) OVER (PARTITION BY meter_id) AS n
  FROM prepared_series
)
SELECT meter_id, CAST(f.fold AS INT) AS fold, ts,
       CASE WHEN pos >= n - (f.fold + 1) * 24 + 1 THEN 'holdout' ELSE 'train' END AS role
FROM ranked, range(0, 3) f(fold)
WHERE pos <= n - f.fold * 24 AND n - (f.fold + 1) * 24 >= 24
"""
