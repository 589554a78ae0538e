"""Covariate side of training rows for models that know the calendar and holidays.

Covariates are scaled per meter and looked up at fixed lags before the steps to forecast; the holidays of those
steps are known in advance and stand beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.operators.features import calendar_features
from voltcast.operators.holidays import holiday_flags
from voltcast.operators.prepare import read_prepared_series
from voltcast.sources.tables import read_table

COVARIATES = ("hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "month_sin", "month_cos", "day_of_year")
#: Rows back from the first step to forecast, so that 1 is the anchor itself.
LAGS = (24, 12, 6, 3, 1)
HORIZON_SECONDS = 6 * 3600
#: Covariates whose range is smaller than this are constant and scaled to 0.
LEAST_RANGE = 1e-9


def scaled_covariates(prepared: DataFrame) -> DataFrame:
    """Calendar covariates of prepared rows, each scaled to 0..1 by its range over the meter's rows."""
    rows = calendar_features(prepared)
    ranges = rows.groupBy("meter_id").agg(*[f(c).alias(f"{name}_{c}") for c in COVARIATES for name, f in (("low", F.min), ("high", F.max))])

    def scaled(c: str):
        spread = F.col(f"high_{c}") - F.col(f"low_{c}")
        return F.when(spread < LEAST_RANGE, 0.0).otherwise((F.col(c) - F.col(f"low_{c}")) / spread).alias(c)

    return rows.join(ranges, "meter_id").select("meter_id", "ts", *map(scaled, COVARIATES))


def covariate_feature_table(prepared: DataFrame, flags: DataFrame, lags: tuple[int, ...] = LAGS,
                            horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """One row per anchor with all lags before and all steps after it: ``meter_id, anchor_ts, past, future_holiday``.

    ``flags`` has is_holiday of every prepared row. ``past`` holds the covariates and is_holiday, lag by lag. Lags may
    come in any order and more than once; the earliest is taken first.
    """
    lags = tuple(sorted(set(lags), reverse=True))
    steps = prepared.select("meter_id", "ts", "step_seconds")
    rows = (scaled_covariates(prepared).join(flags.select("meter_id", "ts", "is_holiday"), ["meter_id", "ts"]).join(steps, ["meter_id", "ts"])
            .withColumns({"at": F.unix_seconds("ts"), "known": F.array(*COVARIATES, F.col("is_holiday").cast("double"))}))
    timed = Window.partitionBy("meter_id").orderBy("at")
    past = F.concat(*[F.lag("known", lag - 1).over(timed) for lag in lags])
    return (rows.select("meter_id", F.col("ts").alias("anchor_ts"), "step_seconds", past.alias("past"),
                        F.collect_list("is_holiday").over(timed.rangeBetween(1, horizon_seconds)).alias("future_holiday"))
            .where(F.col("past").isNotNull() & (F.size("future_holiday") == F.floor(F.lit(horizon_seconds) / F.col("step_seconds"))))
            .drop("step_seconds"))


def run_covariate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariates of all meters' training rows."""
    prepared = read_prepared_series(spark, data_dir)
    flags = holiday_flags(prepared, *(read_table(spark, data_dir, name) for name in ("meters", "sites", "holidays")))
    return covariate_feature_table(prepared, flags)
