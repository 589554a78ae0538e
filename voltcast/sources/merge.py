"""Batch upsert of delivered readings into the clean table, safe to replay and restart.

A batch is all lines received in one UTC day. Each batch is parsed and reduced to its
first line per (meter, instant); the clean table keeps, per key, the line first in
(received_at, source_file, line_no) order. That rule is a ``min`` over the order keys,
so merging is commutative and idempotent: replaying a batch, merging batches together
or in another order all give the same table.

Layout: the clean table is kept in versions, each partitioned by event ``day``. A merge reads
only the days its batches touch, takes the per-key minimum of stored and new lines, and
writes those days as a new version; readers take each day's last one. Older versions stay
until the table's owner removes them. Merged batch ids are
recorded in a log folder only after their data is written; a restart merges the
batches missing from the log (a batch merged but not logged is merged again, which
changes nothing).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.session import checkpoint_root, latest, path_exists, write_version
from voltcast.sources.readings import first_delivered, parse_readings, quarantine
from voltcast.sources.tables import read_table

ORDER = ("received_at", "source_file", "line_no")
#: Batches merged together in one job when catching up.
BATCHES_PER_JOB = 92


def batch_key(received_at: str = "received_at"):
    """Batch id of a line: its UTC receipt day as ``YYYY-MM-DD``."""
    return F.date_format(F.col(received_at), "yyyy-MM-dd")


def merged_batches(spark: SparkSession, log_dir: str) -> set[str]:
    """Batch ids already recorded as merged."""
    if not path_exists(spark, log_dir):
        return set()
    return {r.batch for r in spark.read.parquet(log_dir).select("batch").distinct().collect()}


def merge_lines(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Merge raw reading lines into the clean table under ``root`` and quarantine invalid ones."""
    clean_dir = os.path.join(root, "clean")
    parsed = parse_readings(lines)
    write_version(spark, os.path.join(root, "quarantine"), quarantine(parsed).withColumn("batch", batch_key()).write.partitionBy("batch").parquet)
    new = (first_delivered(parsed.filter(F.col("reject_reason").isNull()), extra=ORDER)
           .withColumn("day", F.to_date("ts"))).persist()
    days = [r.day for r in new.select("day").distinct().collect()]
    merged = new
    if days and path_exists(spark, clean_dir):
        stored = latest(spark, clean_dir, "day").filter(F.col("day").isin(days))
        both = stored.select(*new.columns).unionByName(new)
        merged = first_delivered(both, extra=ORDER).withColumn("day", F.to_date("ts"))
    write_version(spark, clean_dir, merged.hint("rebalance", "day").sortWithinPartitions("meter_id", "ts").write.partitionBy("day").parquet)
    new.unpersist()


def merge_deliveries(spark: SparkSession, readings: DataFrame, root: str,
                     batches_per_job: int = BATCHES_PER_JOB) -> DataFrame:
    """Merge every batch of ``readings`` not yet logged under ``root``; return the clean table.

    Pending batches are merged in receipt order, ``batches_per_job`` at a time, and
    logged after each job.
    """
    checkpoint_root(spark)
    log_dir = os.path.join(root, "batches")
    done = merged_batches(spark, log_dir)
    keyed = readings.withColumn("batch", batch_key())
    pending = sorted(b for b in (r.batch for r in keyed.select("batch").distinct().collect()) if b not in done)
    for i in range(0, len(pending), batches_per_job):
        group = pending[i:i + batches_per_job]
        received = (F.col("received_at") >= F.to_timestamp(F.lit(group[0]))) & (
            F.col("received_at") < F.to_timestamp(F.lit(group[-1])) + F.expr("INTERVAL 1 DAY"))
        merge_lines(spark, keyed.filter(received & F.col("batch").isin(group)).drop("batch"), root)
        spark.createDataFrame([(b,) for b in group], "batch string").write.mode("append").parquet(log_dir)
    return clean_table(spark, root)


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean readings that all merges under ``root`` have left."""
    return latest(spark, os.path.join(root, "clean"), "day").select("meter_id", "ts", "value")


def run_merge_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings built by merging the ``readings`` table batch by batch into a new clean table."""
    root = os.path.join(checkpoint_root(spark), f"merge-{uuid.uuid4().hex}")
    return merge_deliveries(spark, read_table(spark, data_dir, "readings"), root)
