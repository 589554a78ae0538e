"""Streaming ingest of delivered reading files: first-delivered dedup and an hourly table.

Files are read with the file stream source in arrival order, as many at a time as a batch of
fixed size holds, so that the number of batches follows the bytes delivered and not the number
of files. Each micro-batch runs in ``foreachBatch`` and does three idempotent writes, all
keyed by the batch id that Spark's checkpoint hands back after a restart:

1. invalid lines go to the quarantine folder ``batch_id=N``;
2. the batch's first-delivered lines per (meter, instant) that no earlier batch has
   appended go to the clean table, partitioned by ``batch_id`` and event ``day``; the
   anti-join reads only the days the batch touches;
3. hourly means of every day the batch touched are worked out anew from the clean table
   and become a new version of those days; readers take each day's last version.

A part appears once it is complete and is never replaced, so a replayed batch writes only
what is missing. Lines may be late by any time: the clean table itself tells what is known.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.session import checkpoint_root, latest, path_exists, write_once
from voltcast.sources.readings import first_delivered, parse_readings, quarantine
from voltcast.sources.tables import READINGS

#: Bytes of files that one batch takes; a larger file is a batch of its own.
BATCH_BYTES = 256 << 20


def _touched_days(df: DataFrame) -> list:
    """Distinct event days of a batch: bounded by the calendar, not by the data size."""
    return [r.day for r in df.select("day").distinct().collect()]


def _existing(spark: SparkSession, path: str, days: list, batch_id: int) -> DataFrame | None:
    if not days or not path_exists(spark, path):
        return None
    return (spark.read.schema("meter_id long, ts timestamp, batch_id int, day date").parquet(path)
            .filter(F.col("day").isin(days) & (F.col("batch_id") != batch_id)))


def _process_batch(batch: DataFrame, batch_id: int, out: dict, hourly: bool) -> None:
    spark = batch.sparkSession
    parsed = parse_readings(batch)
    write_once(spark, os.path.join(out["quarantine"], f"batch_id={batch_id}"), quarantine(parsed).write.parquet)
    valid = parsed.filter(F.col("reject_reason").isNull())
    fresh = (first_delivered(valid, extra=("received_at", "source_file", "line_no"))
             .withColumn("day", F.to_date("ts")))
    days = _touched_days(valid.select(F.to_date("ts").alias("day")))
    before = _existing(spark, out["clean"], days, batch_id)
    new = fresh if before is None else fresh.join(before.select("meter_id", "ts"), ["meter_id", "ts"], "left_anti")
    write_once(spark, os.path.join(out["clean"], f"batch_id={batch_id}"), new.hint("rebalance", "day").write.partitionBy("day").parquet)
    if hourly and days:
        clean = spark.read.parquet(out["clean"]).filter(F.col("day").isin(days))
        per_hour = (clean.groupBy("meter_id", F.date_trunc("hour", "ts").alias("hour_start"))
                    .agg(F.avg("value").alias("mean_kw"), F.count("value").alias("n_values"))
                    .withColumn("day", F.to_date("hour_start")))
        write_once(spark, os.path.join(out["hourly"], f"version={batch_id}"), per_hour.hint("rebalance", "day").write.partitionBy("day").parquet)


def stream_folders(root: str) -> dict:
    """Sink and checkpoint folders of one streaming job under ``root``."""
    return {name: os.path.join(root, name) for name in ("clean", "quarantine", "hourly", "checkpoint")}


def run_reading_stream(spark: SparkSession, source_dir: str, root: str, hourly: bool = True,
                       batch_bytes: int = BATCH_BYTES, file_glob: str | None = None) -> dict:
    """Process every file available in ``source_dir`` and stop; rerun to pick up new files.

    ``file_glob`` restricts the files read by name. ``root`` holds the sinks and the
    stream checkpoint; rerunning with the same root resumes from the checkpoint.
    """
    out = stream_folders(root)
    reader = spark.readStream.schema(READINGS).option("maxBytesPerTrigger", batch_bytes)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: _process_batch(df, bid, out, hourly))
             .option("checkpointLocation", out["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out


def clean_table(spark: SparkSession, out: dict) -> DataFrame:
    return spark.read.parquet(out["clean"]).select("meter_id", "ts", "value")


def hourly_table(spark: SparkSession, out: dict) -> DataFrame:
    return latest(spark, out["hourly"], "day").select("meter_id", "hour_start", "mean_kw", "n_values")


def _fresh_root(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def _readings(data_dir: str) -> str:
    """Pattern for the readings table: a stream reads a single file only when a pattern names it."""
    return os.path.join(data_dir, "{readings}.parquet")


def run_stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings built by the streaming job from the ``readings`` table."""
    out = run_reading_stream(spark, _readings(data_dir), _fresh_root(spark, "stream-dedup"), hourly=False)
    return clean_table(spark, out)


def run_stream_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means maintained by the streaming job from the ``readings`` table."""
    out = run_reading_stream(spark, _readings(data_dir), _fresh_root(spark, "stream-hourly"))
    return hourly_table(spark, out)
