"""Model covariates: Berlin calendar features, target scaling and the lag table for direct models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.functions.calendar import DUCK_LOCAL, cyclic, local_time
from voltcast.operators.prepare import PREPARED_SERIES_CTE, read_prepared_series
from voltcast.operators.splits import TRAIN_END, TRAIN_START, in_range


def calendar_features(prepared: DataFrame) -> DataFrame:
    """Local hour (fractional), weekday, month, day of year and their sine / cosine encodings."""
    lt = local_time("ts")
    hour, minute = F.hour(lt), F.minute(lt)
    weekday, month = F.weekday(lt), F.month(lt)
    hs, hc = cyclic(hour, 24)
    ws, wc = cyclic(weekday, 7)
    ms, mc = cyclic(month - 1, 12)
    return prepared.select(
        "meter_id", "ts", (hour + minute / 60.0).alias("hour_frac"), weekday.alias("weekday"),
        month.alias("month"), F.dayofyear(lt).alias("day_of_year"),
        hs.alias("hour_sin"), hc.alias("hour_cos"), ws.alias("weekday_sin"), wc.alias("weekday_cos"),
        ms.alias("month_sin"), mc.alias("month_cos"))


def run_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_features(read_prepared_series(spark, data_dir))


def minmax_fit(prepared: DataFrame) -> DataFrame:
    """Scaler state per meter, fitted on January rows only: ``meter_id, lo, hi``."""
    jan = prepared.filter(in_range("ts", TRAIN_START, TRAIN_END))
    return jan.groupBy("meter_id").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def minmax_apply(prepared: DataFrame, state: DataFrame) -> DataFrame:
    """Scaled values ``(value - lo) / (hi - lo)``, 0 for a constant fit."""
    scaled = F.when(F.col("hi") > F.col("lo"), (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))) \
        .otherwise(F.lit(0.0))
    return (prepared.join(state, "meter_id")
            .select("meter_id", "ts", "value", scaled.alias("scaled"), "lo", "hi"))


def minmax_inverse(scaled: DataFrame) -> DataFrame:
    """Values back from scaled ones: ``lo + scaled * (hi - lo)``."""
    return scaled.withColumn("restored", F.col("lo") + F.col("scaled") * (F.col("hi") - F.col("lo")))


def run_target_minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = read_prepared_series(spark, data_dir)
    return minmax_apply(prepared, minmax_fit(prepared))


CALENDAR_FEATURES_SQL = "WITH " + PREPARED_SERIES_CTE + f""",
l AS (SELECT meter_id, ts, {DUCK_LOCAL} AS lt FROM prepared_series)
SELECT meter_id, ts, hour(lt) + minute(lt) / 60.0 AS hour_frac, CAST(isodow(lt) - 1 AS INT) AS weekday,
       CAST(month(lt) AS INT) AS month, CAST(dayofyear(lt) AS INT) AS day_of_year,
       sin(2 * pi() * hour(lt) / 24) AS hour_sin, cos(2 * pi() * hour(lt) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(lt) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(lt) - 1) / 7) AS weekday_cos,
       sin(2 * pi() * (month(lt) - 1) / 12) AS month_sin, cos(2 * pi() * (month(lt) - 1) / 12) AS month_cos
FROM l
"""

TARGET_MINMAX_SCALING_SQL = "WITH " + PREPARED_SERIES_CTE + r""",
st AS (
  SELECT meter_id, min(value) AS lo, max(value) AS hi FROM prepared_series
  WHERE ts >= TIMESTAMP '2016-01-01' AND ts < TIMESTAMP '2016-02-01' GROUP BY meter_id
)
SELECT p.meter_id, p.ts, p.value,
       CASE WHEN hi > lo THEN (p.value - lo) / (hi - lo) ELSE 0.0 END AS scaled, lo, hi
FROM prepared_series p JOIN st ON st.meter_id = p.meter_id
"""
