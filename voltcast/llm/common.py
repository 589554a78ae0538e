"""What several corpus operators share: scratch tables, sized joins, links to components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.session import checkpoint_root, table_path

#: A side of a join is broadcast only when it has no more rows than this.
BROADCAST_ROWS = 200_000
#: Numbers that the vectors of a block hold at most when it is sent to all tasks.
BLOCK_NUMBERS = 1 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for intermediate tables, below the folder that all executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for what runs inside."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back: later steps start from the files, also after a lost executor."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, marked for broadcast when a count shows that it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def stored_from_texts(df: DataFrame, path: str) -> DataFrame:
    """Like ``stored``, for what Python works out from whole texts: few rows at a time, as some are very long."""
    with settings(df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        return stored(df, path)


def hashed_sample(df: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` different rows of ``df``, chosen by their hash: all of them if there are no more.

    Hashes are spread evenly, so a limit on the hash leaves about as many rows as are wanted, and no task has to
    gather rows of all others.
    """
    hashed = df.select(F.struct("*").alias("row"), F.xxhash64("*").alias("order"))
    different = hashed.agg(F.approx_count_distinct("order", 0.02)).first()[0]
    if different > rows:
        hashed = hashed.where(F.col("order") < int(2**64 * rows / different) - 2**63)
    return hashed.groupBy("order").agg(F.min("row").alias("row")).orderBy("order").limit(rows).select("row.*")


def one_row_each(df: DataFrame, key: str, *values: str) -> DataFrame:
    """``key`` and ``values``: of rows with the same key, the one with the smallest values; none for a null key."""
    least = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*values)).alias("least"))
    return least.select(key, "least.*")


def vectors_of(column: pa.Array, width: int) -> np.ndarray:
    """An array column of whole numbers as rows of a table; shorter ones end in zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def against_all(asked: DataFrame, rows: DataFrame, folder: str, schema: str,
                compare: Callable[[pa.Table, int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``compare`` finds for every block of ``asked`` in every partition of ``rows``.

    Both tables are stored ones, and ``asked`` has vec_id and vector. It is cut into blocks of bounded size, each of
    which is sent to all tasks, so ``rows`` are read where they lie and only results are shuffled later. ``compare``
    gets a block, the length of the longest vector and the batches of a partition.
    """
    spark = rows.sparkSession
    longest, total = asked.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    width = max(longest, rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0])
    blocks = max(1, -(-2 * total * longest // BLOCK_NUMBERS))
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        sent = spark.sparkContext.broadcast(own)
        found = rows.mapInArrow(lambda batches: compare(sent.value, width, batches), schema)
        found.write.parquet(f"{folder}/{block}")
        sent.destroy()
    return spark.read.schema(schema).parquet(*[f"{folder}/{block}" for block in range(blocks)])


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Whole groups of a partition that is sorted by ``keys``; a group may span several batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        change = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy().nonzero()[0]
        if held and (held[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
            change = change[1:]
        starts = [0, *change[change > 0], len(batch)]
        if held and len(change) and change[0] == 0:
            yield pd.concat(held)
            held = []
        for a, b in zip(starts[:-1], starts[1:]):
            held.append(batch.iloc[a:b])
            if b < len(batch):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pd.concat(held)


def block_pairs(member: Column, size: Column, limit: int) -> Column:
    """Names of the parts of a group to which a member goes, so that every two members meet in one.

    A group of up to ``limit`` members has one part. A larger one is cut into blocks, and each
    part holds two of them.
    """
    blocks = F.ceil(size / F.lit(limit)).cast("int")
    own = F.pmod(F.xxhash64(member), F.greatest(blocks, F.lit(1))).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(1))), lambda j: j != own)
    named = F.transform(others, lambda j: F.least(own, j) * F.lit(1 << 20).cast("long") + F.greatest(own, j))
    return F.when(blocks > 1, named).otherwise(F.array(F.lit(0).cast("long")))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has the long columns ``a`` and ``b``; the result has ``node`` and ``root``, and a row
    for each node that has a link to another one. Every round ties all neighbours of a node to the
    smallest of them, first the larger neighbours and then the smaller ones, until nothing changes.
    Minima are combined before the shuffle, so a node with very many links is no burden.
    """
    def tied(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a").withColumn("least", F.least("a", "least"))

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), f"{folder}/links")
    before, step = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = state, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tied(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = tied(large).select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                     F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
                                             ).alias("edge")).select("edge.*").where("a <> b").distinct()
        edges = stored(small, f"{folder}/links-{step}")
