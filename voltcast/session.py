"""Session helpers: UTC session clock, checkpoint folder, table paths."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Time zone used for all instants. Calendar features use Berlin local time on top.
SESSION_TZ = "UTC"
#: Local calendar used for day boundaries, hours, weekdays and holidays.
LOCAL_TZ = "Europe/Berlin"


def build_session(master: str = "local[*]", app: str = "voltcast", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    On a cluster, leave ``checkpoint_dir`` as None: the shared folder named by
    ``spark.checkpoint.dir`` in the cluster configuration is used.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", SESSION_TZ)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    if checkpoint_dir is not None and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; timestamps are instants, rendered in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TZ:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TZ)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables (``spark.checkpoint.dir``).

    Raises when the setting is absent: a machine-local temporary folder is not
    safe on a cluster, so the caller must configure one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder for one run's tables, below the folder that the driver and all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Let ``write`` fill a new folder that becomes ``path`` when it is complete, unless ``path`` exists; say whether it was written.

    What a stopped run left lies beside ``path`` under a hidden name. It is neither read nor removed.
    """
    if path_exists(spark, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/.{name}-{uuid.uuid4().hex}"
    write(attempt)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    if not target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(hadoop.Path(attempt), target):
        raise OSError(f"{attempt} is complete but could not become {path}")
    return True


def write_version(spark: SparkSession, folder: str, write: Callable[[str], None]) -> int:
    """Add the next version to a table that is kept in versions, and return its number. Earlier ones stay as they are."""
    version = 0
    while not write_once(spark, f"{folder}/version={version}", write):
        version += 1
    return version


def latest(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """A table kept in versions and partitioned by ``key``, a day: the rows of each day's last version."""
    rows = spark.read.parquet(folder)
    return rows.join(F.broadcast(rows.groupBy(key).agg(F.max("version").alias("version"))), [key, "version"]).drop("version")


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
