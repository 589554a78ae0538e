"""Explicit schemas of the input tables and a reader that applies them.

Reading with a fixed schema (instead of inferring one) keeps column types stable
across deliveries and lets Parquet prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voltcast.session import ensure_utc, table_path

READINGS = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("utc_timestamp", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

METERS = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("step_seconds", T.IntegerType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("removed_at", T.TimestampType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("notes", T.StringType()),
])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("holiday_name", T.StringType()),
])

MODEL_TEMPLATES = T.StructType([
    T.StructField("template_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("col_name", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("load", T.ArrayType(T.DoubleType())),
    T.StructField("unixtime", T.ArrayType(T.LongType())),
    T.StructField("model_params", T.StringType()),
    T.StructField("enable_hpo", T.BooleanType()),
    T.StructField("tuning_objective", T.StringType()),
])

SCHEMAS = {
    "readings": READINGS,
    "meters": METERS,
    "sites": SITES,
    "holidays": HOLIDAYS,
    "model_templates": MODEL_TEMPLATES,
    "forecast_requests": FORECAST_REQUESTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
