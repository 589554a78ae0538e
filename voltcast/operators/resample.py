"""Resampling and energy statistics: hourly means, local daily energy, weekend and night shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.calendar import DUCK_LOCAL, local_date, local_hhmm, local_hour, local_weekday
from voltcast.operators.prepare import PREPARED_SERIES_CTE, read_prepared_series
from voltcast.sources.readings import CLEAN_READINGS_CTE, read_clean_readings
from voltcast.sources.tables import read_table


def hourly_mean(clean: DataFrame) -> DataFrame:
    """Mean power per meter and UTC hour over clean readings (null when all values are null)."""
    return (clean.groupBy("meter_id", F.date_trunc("hour", "ts").alias("hour_start"))
            .agg(F.avg("value").alias("mean_kw"), F.count("value").alias("n_values")))


def run_hourly_mean_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_mean(read_clean_readings(spark, data_dir))


def daily_energy(prepared: DataFrame) -> DataFrame:
    """Energy and power statistics per meter and Berlin local date.

    Peak and trough times are those of the earliest instant holding the extreme value:
    ``min(struct(-value, ts))`` breaks ties by time inside a mergeable aggregate.
    """
    step_h = F.col("step_seconds") / 3600.0
    g = (prepared.withColumn("local_date", local_date("ts"))
         .groupBy("meter_id", "local_date")
         .agg(F.sum("value").alias("total"), F.first("step_seconds").alias("step_seconds"),
              F.avg("value").alias("mean_kw"), F.max("value").alias("max_kw"),
              F.min("value").alias("min_kw"),
              F.min(F.struct((-F.col("value")).alias("k"), F.col("ts"))).alias("peak"),
              F.min(F.struct(F.col("value").alias("k"), F.col("ts"))).alias("trough"),
              F.count(F.lit(1)).alias("n_points")))
    return g.select("meter_id", "local_date", (F.col("total") * step_h).alias("energy_kwh"),
                    "mean_kw", "max_kw", "min_kw",
                    local_hhmm(F.col("peak.ts")).alias("peak_time"),
                    local_hhmm(F.col("trough.ts")).alias("trough_time"), "n_points",
                    "step_seconds")


def run_daily_energy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_energy(read_prepared_series(spark, data_dir)).drop("step_seconds")


def weekend_night_share(prepared: DataFrame) -> DataFrame:
    """Total energy per meter and the shares used on local weekends and at local night."""
    weekend = local_weekday("ts") >= 5
    hour = local_hour("ts")
    night = (hour >= 23) | (hour <= 6)
    g = prepared.groupBy("meter_id").agg(
        F.sum("value").alias("total"), F.first("step_seconds").alias("step_seconds"),
        F.sum(F.when(weekend, F.col("value")).otherwise(0.0)).alias("weekend"),
        F.sum(F.when(night, F.col("value")).otherwise(0.0)).alias("night"))
    total_kwh = F.col("total") * F.col("step_seconds") / 3600.0
    return g.select("meter_id", total_kwh.alias("total_kwh"),
                    F.when(F.col("total") != 0, F.col("weekend") / F.col("total")).alias("weekend_share"),
                    F.when(F.col("total") != 0, F.col("night") / F.col("total")).alias("night_share"))


def run_weekend_night_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_night_share(read_prepared_series(spark, data_dir))


def site_daily_energy(daily: DataFrame, meters: DataFrame, sites: DataFrame) -> DataFrame:
    """Energy per site, sector and local date, summed over the site's meters.

    Rows arrive already reduced to one per (meter, day); the sum per (site, day) is a
    partial aggregate, so a site holding a large share of meters does not make a hot task.
    """
    sector = sites.select("site_id", F.lower(F.trim("sector")).alias("sector"))
    return (daily.join(meters.select("meter_id", "site_id"), "meter_id")
            .groupBy("site_id", "local_date")
            .agg(F.sum("energy_kwh").alias("energy_kwh"), F.count(F.lit(1)).alias("meters"))
            .join(sector, "site_id", "left")
            .select("site_id", "sector", "local_date", "energy_kwh", "meters"))


def run_site_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_energy(read_prepared_series(spark, data_dir))
    return site_daily_energy(daily, read_table(spark, data_dir, "meters"), read_table(spark, data_dir, "sites"))


HOURLY_MEAN_RESAMPLE_SQL = "WITH " + CLEAN_READINGS_CTE + r"""
SELECT meter_id, date_trunc('hour', ts) AS hour_start, avg(value) AS mean_kw, count(value) AS n_values
FROM clean_readings GROUP BY 1, 2
"""

DAILY_ENERGY_CTE = PREPARED_SERIES_CTE + f""",
local_rows AS (
  SELECT meter_id, ts, value, step_seconds, CAST({DUCK_LOCAL} AS DATE) AS local_date,
         strftime({DUCK_LOCAL}, '%H:%M') AS hhmm
  FROM prepared_series
),
daily_energy AS (
  SELECT meter_id, local_date, sum(value) * any_value(step_seconds) / 3600.0 AS energy_kwh,
         avg(value) AS mean_kw, max(value) AS max_kw, min(value) AS min_kw,
         arg_min(hhmm, (-value, ts)) AS peak_time, arg_min(hhmm, (value, ts)) AS trough_time,
         count(*) AS n_points, any_value(step_seconds) AS step_seconds
  FROM local_rows GROUP BY meter_id, local_date
)
"""

DAILY_ENERGY_STATS_SQL = ("WITH " + DAILY_ENERGY_CTE + "SELECT meter_id, local_date, energy_kwh, mean_kw, "
                          "max_kw, min_kw, peak_time, trough_time, n_points FROM daily_energy")

WEEKEND_NIGHT_SHARE_SQL = "WITH " + PREPARED_SERIES_CTE + f"""
SELECT meter_id, sum(value) * any_value(step_seconds) / 3600.0 AS total_kwh,
       CASE WHEN sum(value) <> 0 THEN sum(CASE WHEN isodow({DUCK_LOCAL}) >= 6 THEN value ELSE 0 END) / sum(value) END
         AS weekend_share,
       CASE WHEN sum(value) <> 0 THEN sum(CASE WHEN hour({DUCK_LOCAL}) >= 23 OR hour({DUCK_LOCAL}) <= 6
                                               THEN value ELSE 0 END) / sum(value) END AS night_share
FROM prepared_series GROUP BY meter_id
"""

SITE_DAILY_ENERGY_SQL = "WITH " + DAILY_ENERGY_CTE + r"""
SELECT m.site_id, any_value(lower(trim(s.sector))) AS sector, d.local_date,
       sum(d.energy_kwh) AS energy_kwh, count(*) AS meters
FROM daily_energy d JOIN meters m ON m.meter_id = d.meter_id
LEFT JOIN sites s ON s.site_id = m.site_id
GROUP BY m.site_id, d.local_date
"""
