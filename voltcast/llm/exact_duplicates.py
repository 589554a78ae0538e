"""Exact duplicates by a stream that keeps one state entry per text, on disk and without expiry.

Documents are first laid down in a content table, where every row has a number. A stream then reads
digests and row numbers from it. Its state, held by RocksDB on the executors, has one entry per
digest: the document that stays, the row number where its bytes lie, and how many rows have come.
Where a digest came more than once, the full texts are compared before the rows count as equal.
Entries never expire, so a copy is found however long after the first it arrives: a later delivery goes on
from the state and the content table that earlier ones have left in the same folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import if_small, read, scratch_folder, settings, stored
from voltcast.session import path_exists, write_once

#: White space that does not count when texts are compared.
SPACES = "[\\x20\\x09-\\x0D]+"
#: The least of these is the row that stays: longest original text, then smallest doc_id, then first delivered.
PRECEDENCE = "struct(-n_points AS shorter, doc.doc_id IS NULL AS unnamed, doc.doc_id AS doc_id, delivery, row)"
_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    # The stream ends when all files are read; until then idle stores would only fill memory and disk.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalised(text: Column) -> Column:
    """The text without white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACES, "")


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text in UTF-8."""
    return F.sha2(text, 256)


def content_table(docs: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> tuple[DataFrame, int]:
    """Lay down a delivery beside those that ``folder`` has; also returns its number.

    The table has the rows of all deliveries: delivery and row (numbers), n_points, digest, and doc, which holds
    all columns of ``docs``.
    """
    spark, path, delivery = docs.sparkSession, f"{folder}/content", 0
    while path_exists(spark, f"{path}/delivery={delivery}"):
        delivery += 1
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.select(F.monotonically_increasing_id().alias("row"),
                       F.coalesce(F.char_length("doc.text"), F.lit(0)).cast("long").alias("n_points"),
                       digest(normalised(F.col("doc.text"))).alias("digest"), "doc")
    rows.write.parquet(f"{path}/delivery={delivery}")
    return spark.read.schema(rows.withColumn("delivery", F.lit(delivery)).schema).parquet(path), delivery


def first_seen(content: DataFrame, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over the files in ``source`` until none is left: digest, stays, group_size.

    ``stays`` names the document with the longest original text, then the smallest doc_id, and the
    row that holds it. A run that breaks off goes on from the checkpoint in ``folder``.
    """
    spark = content.sparkSession
    reader = spark.readStream.schema(content.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    state = reader.parquet(source).groupBy("digest").agg(F.min(F.expr(PRECEDENCE)).alias("stays"), F.count("*").alias("group_size"))

    def keep(changed: DataFrame, batch: int) -> None:
        write_once(spark, f"{folder}/changes/batch={batch}", changed.write.parquet)

    with settings(spark, _STATE):
        query = (state.writeStream.outputMode("update").foreachBatch(keep).trigger(availableNow=True)
                 .option("checkpointLocation", f"{folder}/state").start())
        query.awaitTermination()
    changes = spark.read.schema(state.schema).option("basePath", f"{folder}/changes").parquet(f"{folder}/changes")
    return changes.groupBy("digest").agg(F.min("stays").alias("stays"), F.max("group_size").alias("group_size"))


def judged_rows(content: DataFrame, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """delivery, row, doc_id, digest, keep_id, group_size, kept for every row of a content table."""
    scratch = scratch_folder(content.sparkSession, "exact-duplicates")
    if content.isEmpty():
        groups = content.select("digest", F.struct(F.col("doc.doc_id").alias("doc_id"), "delivery", "row").alias("stays"),
                                F.lit(1).cast("long").alias("group_size"))
    else:
        groups = stored(first_seen(content, source, folder, files_per_batch), f"{scratch}/groups")
    repeated = groups.where("group_size > 1").select("digest")
    text = normalised(F.col("doc.text"))
    mixed = stored(content.join(if_small(repeated), "digest", "left_semi").select("digest", text.alias("text")).groupBy("digest")
                   .agg((F.min("text") != F.max("text")).alias("mixed")).where("mixed").select("digest"), f"{scratch}/mixed")
    rows = content.select("delivery", "row", F.col("doc.doc_id").alias("doc_id"), "digest")
    if mixed.isEmpty():
        found = rows.join(groups, "digest")
    else:
        apart = content.join(mixed, "digest", "left_semi").withColumn("text", text)
        own = apart.groupBy("digest", "text").agg(F.min(F.expr(PRECEDENCE)).alias("stays"), F.count("*").alias("group_size"))
        found = (rows.join(mixed, "digest", "left_anti").join(groups, "digest")
                 .unionByName(apart.select("delivery", "row", F.col("doc.doc_id").alias("doc_id"), "digest", "text")
                              .join(own, ["digest", "text"]).drop("text")))
    first = (F.col("row") == F.col("stays.row")) & (F.col("delivery") == F.col("stays.delivery"))
    return found.select("delivery", "row", "doc_id", "digest", F.col("stays.doc_id").alias("keep_id"), "group_size", first.alias("kept"))


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                     files_per_batch: int | None = None, folder: str | None = None) -> DataFrame:
    """One row per row of ``docs``: delivery, row (a number), doc_id, digest, keep_id, group_size, kept.

    Texts are equal when they are identical without white space. Null texts count as empty and
    equal each other. Of repeated rows exactly one is kept. A null doc_id comes after all others.
    Should two different texts share a digest, they form groups of their own. Other columns are
    ignored, and an empty table gives an empty result.

    With a ``folder`` that earlier calls have used, ``docs`` are a further delivery: its rows are judged together
    with all delivered before, and group_size counts those too. Where the row that stays is an earlier one, no row
    of this delivery is kept; a longer text can also take the place of an earlier one.
    """
    folder = folder or scratch_folder(docs.sparkSession, "exact-duplicates")
    content, delivery = content_table(docs.select("doc_id", "text"), folder, digest)
    found = judged_rows(content, f"{folder}/content", folder, files_per_batch)
    return found.where(F.col("delivery") == delivery)


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that stay when of equal texts only one is kept."""
    folder = scratch_folder(docs.sparkSession, "exact-duplicates")
    content, _ = content_table(docs, folder)
    dropped = stored(judged_rows(content, f"{folder}/content", folder).where("NOT kept").select("row"), f"{folder}/dropped")
    return content.join(if_small(dropped), "row", "left_anti").select("doc.*")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    found = duplicate_groups(read(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
