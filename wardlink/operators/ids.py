"""Dense group numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlink.session import shared_dir


def dense_ids(df: DataFrame, key_cols: Sequence[str], id_col: str, num_partitions: int | None = None) -> DataFrame:
    """Number distinct keys densely from 0 in sorted order and attach the number to each row.

    Keys sort column by column in code point order (Spark's binary string
    order). A key with a null part gets no number. The distinct keys are
    range-partitioned and numbered within each partition; partition offsets
    come from a table with one row per partition, so no step sees all keys in
    one task.
    """
    key_cols = list(key_cols)
    not_null = F.lit(True)
    for c in key_cols:
        not_null = not_null & F.col(c).isNotNull()
    keys = df.select(*key_cols).where(not_null).distinct()
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range bounds are sampled at run time, so the partitioned keys are
    # materialised once (reliable checkpoint in the shared folder) and both the
    # in-partition numbers and the partition counts read that one copy.
    shared_dir(spark)
    ranged = keys.repartitionByRange(n, *key_cols).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*key_cols)) - 1)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven-small table, so ordering it globally and
    # broadcasting it are both safe.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = local.join(F.broadcast(offsets), "_pid").select(
        *key_cols, (F.col("_offset") + F.col("_local")).cast("bigint").alias(id_col)
    )
    return df.join(numbered, on=key_cols, how="left")
