"""Ingest of delivered meter readings: parse, quarantine, keep first delivered line.

Readings arrive as daily files per meter, possibly late, repeated or corrected. A line
is valid when its timestamp parses (see :mod:`voltcast.functions.instants`). For each
(meter, instant) the clean table keeps the line first in (received_at, source_file,
line_no) order: the first delivery wins and later corrections lose.

Deduplication is a hash aggregate on (meter_id, ts) that keeps ``min(struct(order
keys, value))``, so the result does not depend on input order. The clean readings deal
lines out by meter first, which serves all later steps by meter; where lines are not dealt
out before, copies collapse on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.instants import parse_instant
from voltcast.session import new_folder
from voltcast.sources.tables import read_table

#: Number of hash buckets used to lay out the clean table by meter.
CLEAN_TABLE_BUCKETS = 64


def parse_readings(raw: DataFrame) -> DataFrame:
    """Add ``ts`` (UTC instant or null) and ``reject_reason`` to raw reading lines."""
    instant, reason = parse_instant(F.col("utc_timestamp"))
    return raw.withColumn("ts", instant).withColumn("reject_reason", reason)


def names_instant_before(instant: dt.datetime) -> Column:
    """Whether a line's text may name an instant before ``instant``; false only for texts that surely do not.

    Every accepted layout starts with the local date, less than a day away from the UTC date, so the text tells
    without being parsed. Spaces before it sort lower and count as earlier.
    """
    return F.col("utc_timestamp") < (instant + dt.timedelta(days=2)).date().isoformat()


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their reason; these never reach the clean table."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "meter_id", "site_id", "utc_timestamp", "value", "source_file", "line_no",
        "received_at", "reject_reason")


def first_delivered(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep, per (meter_id, ts), the line first in (received_at, source_file, line_no) order.

    ``valid`` holds parsed valid lines. ``extra`` names further columns of the winning
    line to keep (for example ``site_id`` or ``received_at``).
    """
    order_cols = ("received_at", "source_file", "line_no")
    order = [F.col(c) for c in order_cols]
    keep = [F.col("value")] + [F.col(c) for c in extra if c not in order_cols]
    first = F.min(F.struct(*order, *keep)).alias("first")
    return (valid.groupBy("meter_id", "ts").agg(first)
            .select("meter_id", "ts", "first.value", *[f"first.{c}" for c in extra]))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Clean long table ``(meter_id, ts, value)``: one row per meter and valid instant.

    Lines are dealt out by meter, so that what follows by meter needs no second shuffle or sort. Lines
    of a delivery stay next to each other on the way and compress well.
    """
    valid = parse_readings(raw).filter(F.col("ts").isNotNull())
    return first_delivered(valid.select("meter_id", "ts", "value", "received_at", "source_file", "line_no").repartition("meter_id"))


def ingest_counts(raw: DataFrame) -> DataFrame:
    """One row of counters: lines, quarantined, exact copies and superseded lines.

    ``exact_copies`` counts repeated identical rows; ``superseded`` counts distinct valid
    lines that lost to an earlier delivery of the same meter and instant.
    """
    parsed = parse_readings(raw)
    cols = ["meter_id", "site_id", "utc_timestamp", "value", "source_file", "line_no",
            "received_at", "ts", "reject_reason"]
    distinct_rows = parsed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    valid = F.col("reject_reason").isNull()
    totals = distinct_rows.agg(
        F.sum("copies").alias("lines"),
        F.sum(F.when(~valid, F.col("copies")).otherwise(0)).alias("quarantined"),
        F.sum(F.col("copies") - 1).alias("exact_copies"),
        F.count(F.when(valid, F.lit(1))).alias("valid_distinct"),
        F.count_distinct(F.when(valid, F.struct("meter_id", "ts"))).alias("clean_rows"),
    )
    return totals.select(
        "lines", "quarantined", "exact_copies",
        (F.col("valid_distinct") - F.col("clean_rows")).alias("superseded"), "clean_rows")


def write_clean_table(clean: DataFrame, path: str, buckets: int = CLEAN_TABLE_BUCKETS) -> None:
    """Write the clean table laid out by meter: hash bucket folders, rows sorted by meter and time.

    A folder per meter would create millions of folders at scale; a fixed number of
    hash buckets keeps each meter's rows together while bounding the folder count.
    """
    bucket = F.pmod(F.xxhash64("meter_id"), F.lit(buckets)).cast("int")
    (clean.withColumn("meter_bucket", bucket)
     .repartition("meter_bucket")
     .sortWithinPartitions("meter_id", "ts")
     .write.partitionBy("meter_bucket").parquet(path))


def ingest(raw: DataFrame, folder: str) -> None:
    """Write the clean table, the quarantined lines with their reasons, and the counts below ``folder``."""
    parsed = parse_readings(raw)
    quarantine(parsed).write.parquet(f"{folder}/quarantine")
    write_clean_table(first_delivered(parsed.filter(F.col("reject_reason").isNull())), f"{folder}/clean")
    ingest_counts(raw).write.json(f"{folder}/counts")


def read_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings computed from the ``readings`` table of ``data_dir``."""
    return clean_readings(read_table(spark, data_dir, "readings"))


def run_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings of a data folder and return the clean table written: ``meter_id, ts, value``."""
    folder = new_folder(spark, "readings")
    ingest(read_table(spark, data_dir, "readings"), folder)
    return spark.read.parquet(f"{folder}/clean").select("meter_id", "ts", "value")


# DuckDB form of the clean readings over the raw ``readings`` table, used as an
# independent statement of the ingest rules. ``received_at`` is an instant; it is
# compared as UTC.
CLEAN_READINGS_CTE = r"""
parsed_lines AS (
  SELECT meter_id, site_id, value, source_file, line_no, received_at, trim(utc_timestamp) AS t
  FROM readings
),
typed_lines AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
        OR regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 0
      WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
        AND CAST(substr(t, 21, 2) AS INT) <= 18 AND CAST(substr(t, 24, 2) AS INT) <= 59
        THEN (CASE WHEN substr(t, 20, 1) = '+' THEN 1 ELSE -1 END)
             * (CAST(substr(t, 21, 2) AS INT) * 3600 + CAST(substr(t, 24, 2) AS INT) * 60)
    END AS off_s,
    try_strptime(substr(t, 1, 10) || ' ' || substr(t, 12, 8), '%Y-%m-%d %H:%M:%S') AS wall
  FROM parsed_lines
),
valid_lines AS (
  SELECT DISTINCT meter_id, site_id, value, source_file, line_no, received_at,
         wall - to_seconds(off_s) AS ts
  FROM typed_lines WHERE off_s IS NOT NULL AND wall IS NOT NULL
),
clean_readings AS (
  SELECT meter_id, ts, value FROM valid_lines
  QUALIFY row_number() OVER (PARTITION BY meter_id, ts
                             ORDER BY received_at, source_file, line_no) = 1
)
"""

CLEAN_READINGS_SQL = "WITH " + CLEAN_READINGS_CTE + "SELECT meter_id, ts, value FROM clean_readings"
