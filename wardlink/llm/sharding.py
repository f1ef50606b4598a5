"""Stable shards by jump consistent hashing, written as a partitioned table.

A row's key and the number of shards alone decide its shard, so no ring table
is kept, and appending one shard moves only the rows that the new shard takes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlink.session import new_scratch_path


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard 0..shards-1 of each unsigned 64-bit key.

    Each key jumps forward through ever larger shard counts; the last landing
    place below `shards` is its shard. Only keys still jumping are computed.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        step = 2.0**31 / ((state[active] >> np.uint64(33)).astype(np.float64) + 1)
        landing = np.floor((shard[active] + 1) * step)
        active, landing = active[landing < shards], landing[landing < shards]
        shard[active] = landing.astype(np.int64)
    return shard


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of `key` (any type; null is a key of its own) among `shards`."""

    @F.pandas_udf("int")
    def shard_of(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy().view(np.uint64), shards).astype(np.int32))

    return shard_of(F.xxhash64(key))


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> DataFrame:
    """Write `rows` to `path`, one folder per shard, and return the stored table.

    Added columns: `shard`; `grown_shard`, the shard if one more were appended;
    `slot`, the row's place in its shard, counted from 0 without gaps. Input
    columns of these names are replaced. Null and repeated keys are kept, equal
    keys share a shard, and an empty table gives an empty result.

    The rebalancing exchange cuts large shards into several files and joins
    small ones, so no task holds a whole shard. Slots come from the row counts
    of the written files (one small row per file) and need no sort.
    """
    rows = rows.drop("shard", "grown_shard", "slot")
    placed = rows.withColumns({"shard": jump_shard(F.col(key), shards), "grown_shard": jump_shard(F.col(key), shards + 1)})
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)

    columns = [f for f in placed.schema.fields if f.name != "shard"]
    schema = T.StructType([*columns, T.StructField("shard", T.IntegerType())])
    stored = rows.sparkSession.read.schema(schema).parquet(path)
    per_file = stored.groupBy("shard", F.col("_metadata.file_path").alias("shard_file")).agg(F.count("*").alias("file_rows"))
    earlier = Window.partitionBy("shard").orderBy("shard_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("shard_file", F.coalesce(F.sum("file_rows").over(earlier), F.lit(0)).alias("file_start"))
    # One row per written file, so the table stays small at any input size.
    return (
        stored.withColumns({"shard_file": F.col("_metadata.file_path"), "slot": F.col("_metadata.row_index")})
        .join(F.broadcast(starts), "shard_file")
        .withColumn("slot", F.col("file_start") + F.col("slot"))
        .drop("shard_file", "file_start")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard every document by its id and list where each one lies.

    `size` is the text's UTF-8 bytes plus 8 for the id; a null text has no
    bytes. `law` names the rule that places rows: the key decides.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    stored = write_shards(documents, "doc_id", shards, new_scratch_path(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )
