"""Shards of near equal size by fixed virtual slots.

A record's hash gives it one of a fixed number of virtual slots, for good. Bytes are summed per
slot, and a map tells which shard holds which slot. The map is stored in versions: when sizes or
the number of shards change, a new version moves as few slots as the balance needs, and records
are never hashed again. Everything is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.llm.common import read, scratch_folder, stored
from voltcast.session import path_exists

#: Virtual slots. The map has one row for each, however many records there are.
VIRTUAL_SLOTS = 8192


def sized_records(docs: DataFrame, virtual_slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """doc_id, size (bytes of the text plus 1), text_crc32, virtual_slot; a null text has no bytes."""
    data = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(virtual_slots)))


def slot_loads(records: DataFrame, virtual_slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """virtual_slot, bytes, records: one row per slot, empty ones included."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    slots = records.sparkSession.range(virtual_slots).withColumnRenamed("id", "virtual_slot")
    return slots.join(sums, "virtual_slot", "left").fillna(0, ["bytes", "records"])


def first_map(spark: SparkSession, shards: int, virtual_slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """virtual_slot, shard: the map before any size is known, with as many slots in each shard."""
    return spark.range(virtual_slots).select(F.col("id").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """Edit the map for the present loads: virtual_slot, shard.

    Slots are taken from the largest down. One stays in its shard as long as that holds no more
    than an equal part of all bytes; otherwise it goes to the emptiest shard.
    """
    each = F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "bytes", "shard")
    all_slots = loads.join(slot_map, "virtual_slot").agg(F.array_sort(F.collect_list(each)).alias("slots"),
                                                         (F.sum("bytes") / shards).alias("part"))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("full"),
                     F.array().cast("array<struct<virtual_slot:bigint,shard:int>>").alias("placed"))

    def place(state: Column, slot: Column) -> Column:
        stays = (slot["shard"] < shards) & (F.get(state["full"], slot["shard"]) + slot["bytes"] <= F.col("part"))
        emptiest = (F.array_position(state["full"], F.array_min(state["full"])) - 1).cast("int")
        to = F.when(stays, slot["shard"]).otherwise(emptiest)
        return F.struct(F.transform(state["full"], lambda n, i: n + F.when(i == to, slot["bytes"]).otherwise(0)).alias("full"),
                        F.concat(state["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), to.alias("shard")))
                                 ).alias("placed"))

    placed = all_slots.select(F.explode(F.aggregate("slots", start, place)["placed"]).alias("slot"))
    return placed.select("slot.*")


def save_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store one version of the map below ``folder``; versions are only ever added."""
    return stored(slot_map.coalesce(1), f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, or else the latest: virtual_slot, shard."""
    maps = spark.read.parquet(folder)
    wanted = version if version is not None else maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == wanted).drop("version")


def placed_records(records: DataFrame, slot_map: DataFrame, loads: DataFrame) -> DataFrame:
    """Add shard and place, the record's number within its shard, from 0 without gaps.

    Records are numbered within their virtual slot; slots are lined up by their record counts.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    lined = (slot_map.join(loads, "virtual_slot")
             .select("virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first")))
    own = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (records.withColumn("own", own).join(F.broadcast(lined), "virtual_slot")
            .withColumn("place", (F.col("first") + F.col("own") - 1).cast("long")).drop("first", "own"))


def sharded(docs: DataFrame, shards: int, map_folder: str | None = None, virtual_slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, virtual_slot, shard, place.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts have size 1, null
    and repeated doc_ids are placed like any others, and an empty table gives an empty result. If
    ``map_folder`` holds a map from an earlier call, its latest version is edited for the present sizes and
    number of shards, so that few records move; its number of virtual slots holds. Otherwise the first map is
    stored there. The edited version is added to it.
    """
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "sharding")
    map_folder = map_folder or f"{folder}/map"
    if path_exists(spark, map_folder):
        version, virtual_slots = (spark.read.parquet(map_folder).groupBy("version").count().orderBy(F.desc("version")).first())
        slot_map = load_map(spark, map_folder, version)
    else:
        version, slot_map = 1, save_map(first_map(spark, shards, virtual_slots), map_folder, 1)
    records = stored(sized_records(docs, virtual_slots), f"{folder}/records")
    loads = stored(slot_loads(records, virtual_slots).coalesce(1), f"{folder}/loads")
    slot_map = save_map(rebalanced(slot_map, loads, shards), map_folder, version + 1)
    return placed_records(records, slot_map, loads)


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards with near equal numbers of bytes."""
    found = sharded(read(spark, data_dir, "documents"), 8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
