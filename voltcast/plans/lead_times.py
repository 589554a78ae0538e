"""Accuracy of tree forecasts by lead time, with a model of its own for each step ahead.

All models learn from one table of features, which is written once and partitioned by lead time, so each fit reads
only its own part. Fits are independent: several share the cluster at a time, each writes its forecasts to its own
folder, and a call that finds them there does not repeat them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions import metrics as M
from voltcast.operators.prepare import read_prepared_series
from voltcast.operators.recent_days import FEATURES, forecast, span_features
from voltcast.plans.backtest import TEST_START_S
from voltcast.plans.tree_backtest import DAY, ORIGIN_EVERY, TRAIN_WINDOW
from voltcast.session import new_folder, path_exists, write_once

#: Parameters of every model, and fits that run at a time.
PARAMS = {"maxIter": 6, "maxDepth": 3, "stepSize": 0.3, "minInstancesPerNode": 20, "seed": 42}
PARALLEL = 6
END_S = TEST_START_S + 29 * DAY
#: Differences that a model learns, in parts of a meter's level, are cut off here, as few odd meters would rule it.
LARGEST = 0.5


def with_start_value(rows: DataFrame) -> DataFrame:
    """Let the forecasts of one lead time start from the last value or the usual one, whichever was closer in January."""
    last, level = vector_to_array("features")[FEATURES.index("last")] * F.col("level"), F.col("level")
    errors = rows.where(F.unix_seconds("ts") < TEST_START_S).agg(
        *[F.avg(F.least(F.abs(F.col("value") - x) / level, F.lit(1.0))) for x in (last, F.col("usual"))]).first()
    start = last if (errors[0] or 0) < (errors[1] or 0) else F.col("usual")
    difference = (F.col("value") - F.col("usual")) / level
    return rows.withColumn("usual", start).withColumn("y", F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), difference)))


def lead_time_forecasts(prepared: DataFrame, folder: str, params: dict | None = None) -> DataFrame:
    """February forecasts from every 6-hour origin by models fitted on January: ``meter_id, ts, lead, value, day_ago, yhat``.

    ``lead`` counts seconds from the origin. Origins less than two days after a meter's first row are left out. Without
    any rows in January there is no model and no forecast.
    """
    spark, second = prepared.sparkSession, F.unix_seconds("ts")
    if not path_exists(spark, f"{folder}/features"):
        first = prepared.groupBy("meter_id").agg(F.unix_seconds(F.min("ts")).alias("first_s"))
        spans = prepared.where(second < END_S).select("meter_id", "ts", "value", (F.floor(second / ORIGIN_EVERY) * ORIGIN_EVERY).alias("start_s"))
        rows = (span_features(spans, ORIGIN_EVERY).join(first, "meter_id").where((second >= TEST_START_S - TRAIN_WINDOW) & (F.col("start_s") >= F.col("first_s") + 2 * DAY))
                .withColumn("lead", (second - F.col("start_s")).cast("int")).hint("rebalance", "lead"))
        write_once(spark, f"{folder}/features", rows.write.partitionBy("lead").parquet)
    features = spark.read.parquet(f"{folder}/features")
    leads = sorted(r["lead"] for r in features.where(second < TEST_START_S).select("lead").distinct().collect())

    def fit(lead: int) -> None:
        if not path_exists(spark, f"{folder}/forecasts/{lead}"):
            own = with_start_value(features.where(F.col("lead") == lead))
            found = forecast(own.where(second < TEST_START_S), own.where(second >= TEST_START_S), params or PARAMS)
            write_once(spark, f"{folder}/forecasts/{lead}", found.select("meter_id", "ts", "lead", "value", "day_ago", "yhat").write.parquet)

    with ThreadPoolExecutor(max_workers=PARALLEL) as pool:
        list(pool.map(fit, leads))
    schema = "meter_id long, ts timestamp, lead int, value double, day_ago double, yhat double"
    return spark.read.schema(schema).parquet(*[f"{folder}/forecasts/{lead}" for lead in leads]) if leads else spark.createDataFrame([], schema)


def accuracy_by_lead_hour(forecasts: DataFrame) -> DataFrame:
    """Errors per meter and hour ahead, beside those of the value a day ago on the same instants."""
    a = F.col("value")
    return forecasts.groupBy("meter_id", (F.floor(F.col("lead") / 3600) + 1).cast("int").alias("lead_hour")).agg(
        F.count("*").alias("n_points"), M.rmse(a, F.col("yhat")).alias("rmse"), M.rmse(a, F.col("day_ago")).alias("seasonal_rmse"))


def run_tree_accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy from the first to the sixth hour ahead, per meter."""
    return accuracy_by_lead_hour(lead_time_forecasts(read_prepared_series(spark, data_dir), new_folder(spark, "lead-times")))
