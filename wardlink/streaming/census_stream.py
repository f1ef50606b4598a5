"""Census workbook rows ingested continuously as files land.

Late rows change earlier results: a row that lands after rows below it can
change their filled-down labels, and a sheet's subtotal row can arrive after
its leaves. So every micro-batch (a) appends its raw rows to a raw table, then
(b) recomputes the published rows of every sheet it touched from all raw rows
of that sheet, with the same batch operators as the one-off jobs, and (c)
records a new version of those sheets. Readers take, per sheet, the latest
recorded version. Nothing is deleted or overwritten: a replayed micro-batch
after a restart appends copies that readers drop by row key, and a version
becomes visible only after its rows are written.

Raw rows lie in a fixed number of hash buckets of sheets, so that a recompute
reads only the files of the touched buckets (partition pruning on `sheet_bucket`).

Layout under `store_dir`:
  raw/sheet_bucket=K/epoch=E/   appended raw rows
  rows/epoch=E/                 published rows of the sheets touched at epoch E
  versions/epoch=E/             the sheets (source_file, sheet) touched at epoch E
  boundaries_N/                 ward boundaries in N buckets by name (ward population only)
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardlink.operators.linkage import WARD_TIERS, density, link_first_non_null
from wardlink.operators.reports import REPORT_KEY, SHEET_KEY
from wardlink.plans import census as C
from wardlink.plans import releases as R
from wardlink.sources.publish import exists, full_path, is_complete

DEFAULT_BUCKETS = 64
BOUNDARY_BUCKETS = 64
DEFAULT_STATE_PARTS = 32

CENSUS_POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("ward", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("urban", T.LongType()),
        T.StructField("rural", T.LongType()),
        T.StructField("file_time", T.TimestampType()),
    ]
)


def sheet_bucket(n_buckets: int) -> Column:
    """Stable bucket of a workbook sheet."""
    return F.pmod(F.xxhash64("source_file", "sheet"), F.lit(n_buckets)).cast("int")


def matching(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose values in the columns of `wanted` occur there; nulls equal nulls."""
    other = wanted.withColumnsRenamed({c: f"wanted_{c}" for c in wanted.columns})
    same = [F.col(c).eqNullSafe(F.col(f"wanted_{c}")) for c in wanted.columns]
    return rows.join(other, reduce(lambda a, b: a & b, same), "left_semi")


def current_rows(spark: SparkSession, store_dir: str, key: list[str] | None = None) -> DataFrame | None:
    """Published rows of the latest version of every sheet (None before the first version)."""
    versions_dir, rows_dir = f"{store_dir}/versions", f"{store_dir}/rows"
    if not exists(spark, versions_dir) or not exists(spark, rows_dir):
        return None
    latest = spark.read.parquet(versions_dir).groupBy(*SHEET_KEY).agg(F.max("epoch").alias("epoch"))
    rows = matching(spark.read.parquet(rows_dir), latest)
    if key:
        rows = rows.dropDuplicates(key)
    return rows.drop("epoch")


def _refresh(
    store_dir: str,
    n_buckets: int,
    derive: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """The micro-batch step: append raw rows, recompute the touched sheets, record their new version."""

    def step(batch: DataFrame, epoch: int) -> None:
        spark, number = batch.sparkSession, F.lit(epoch).cast("bigint")
        tagged = batch.withColumns({"sheet_bucket": sheet_bucket(n_buckets), "epoch": number})
        tagged.write.mode("append").partitionBy("sheet_bucket", "epoch").parquet(f"{store_dir}/raw")
        # At most n_buckets values: a bounded list, used as a partition filter.
        buckets = [r[0] for r in tagged.select("sheet_bucket").distinct().collect()]
        if not buckets:
            return
        touched = batch.select(*SHEET_KEY).distinct()
        raw = spark.read.parquet(f"{store_dir}/raw").where(F.col("sheet_bucket").isin(buckets)).drop("sheet_bucket", "epoch")
        derived = derive(matching(raw, touched))
        derived.withColumn("epoch", number).write.mode("append").partitionBy("epoch").parquet(f"{store_dir}/rows")
        touched.withColumn("epoch", number).write.mode("append").partitionBy("epoch").parquet(f"{store_dir}/versions")

    return step


def start_stream(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    derive: Callable[[DataFrame], DataFrame],
    schema: T.StructType = CENSUS_POPULATION_SCHEMA,
    checkpoint_dir: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = False,
    n_buckets: int = DEFAULT_BUCKETS,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a stream over Parquet files landing in `landing_dir` that keeps derived rows current.

    `derive` maps all raw rows of some sheets to their published rows; the
    derived rows must keep `source_file` and `sheet`. The checkpoint makes a
    restarted stream continue after the last committed micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(_refresh(store_dir, n_buckets, derive)).option(
        "checkpointLocation", checkpoint_dir or f"{store_dir}/_checkpoint"
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def leaf_rows(raw: DataFrame) -> DataFrame:
    """Flattened ward population leaf rows of the given raw rows (whole sheets)."""
    return C.flatten_population(raw)


def start_leaf_stream(spark: SparkSession, landing_dir: str, store_dir: str, **kwargs) -> StreamingQuery:
    """Keep the flattened ward population leaf rows current as workbook rows land."""
    return start_stream(spark, landing_dir, store_dir, leaf_rows, **kwargs)


def current_leaves(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The current flattened leaf rows (each workbook row once)."""
    rows = current_rows(spark, store_dir, list(REPORT_KEY))
    return None if rows is None else rows.select(*REPORT_KEY, "city", "district", "ward", "total", "urban", "rural")


def ward_population_rows(measured_wards: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Derivation of linked ward population rows from raw rows, against fixed measured boundaries."""

    def derive(raw: DataFrame) -> DataFrame:
        linked = link_first_non_null(C.normalized_wards(raw), measured_wards, WARD_TIERS, REPORT_KEY, "ward_id")
        return linked.select("source_file", "sheet", "row_no", "ward_id", *R.WARD_LABELS, "area_sqm", "total", "urban", "rural")

    return derive


def bucketed(rows: DataFrame, path: str, key: Sequence[str], n_buckets: int) -> DataFrame:
    """`rows`, written to `path` once in buckets of `key` and read back: joins on `key` do not shuffle them again.

    Only a table tells Spark of its buckets, so one is named for the moment of reading;
    dropping it leaves the files.
    """
    spark = rows.sparkSession
    table, place = f"bucketed_{uuid.uuid4().hex}", full_path(spark, path)
    if is_complete(spark, path):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        quoted = place.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({', '.join(key)}) INTO {n_buckets} BUCKETS LOCATION '{quoted}'")
    else:
        rows.repartition(n_buckets, *key).write.bucketBy(n_buckets, *key).sortBy(*key).option("path", place).saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return found


def start_ward_population_stream(
    spark: SparkSession, landing_dir: str, store_dir: str, measured_wards: DataFrame, **kwargs
) -> StreamingQuery:
    """Keep the published ward population table current as workbook rows land.

    `measured_wards` (ward boundaries with area, no geometry) is read once:
    it is written under the store and read back, so micro-batches join a
    fixed table instead of recomputing the boundaries. It lies in buckets by
    the names that rows are linked by, so only the rows of a micro-batch are
    shuffled to it.
    """
    fixed = bucketed(measured_wards, f"{store_dir}/boundaries_{BOUNDARY_BUCKETS}", WARD_TIERS.join_key, BOUNDARY_BUCKETS)
    return start_stream(spark, landing_dir, store_dir, ward_population_rows(fixed), **kwargs)


def current_ward_population(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The current published ward population table (identical rows once, with density)."""
    rows = current_rows(spark, store_dir)
    if rows is None:
        return None
    table = rows.select("ward_id", *R.WARD_LABELS, "area_sqm", "total", "urban", "rural").distinct()
    return table.withColumn("pop_density", density("total", "area_sqm")).select(*R.WARD_POPULATION_COLUMNS)


# Daily arrivals -----------------------------------------------------------------


def arrival_keys(streams: dict[str, DataFrame]) -> DataFrame:
    """(report, source_file, sheet, row_no, day_start) of every landed row, all reports together; days are UTC days."""
    out = None
    for report, df in streams.items():
        keys = df.select(
            F.lit(report).alias("report"),
            "source_file",
            "sheet",
            "row_no",
            F.expr("timestamp_micros(CAST(floor(unix_micros(file_time) / 86400000000) AS BIGINT) * 86400000000)").alias("day_start"),
        )
        out = keys if out is None else out.unionByName(keys)
    return out


@contextmanager
def _state_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """Streams first started within keep their state in so many parts; the session's own setting stays as it was."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, parts)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _versioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    def step(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("append").partitionBy("epoch").parquet(path)

    return step


def start_arrival_streams(
    spark: SparkSession,
    landing_dirs: dict[str, str],
    schemas: dict[str, T.StructType],
    store_dir: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
    latest: str = "400 days",
    state_parts: int = DEFAULT_STATE_PARTS,
) -> list[StreamingQuery]:
    """Two running counts per report and UTC day: distinct rows and distinct (file, sheet).

    Each count is a streaming de-duplication followed by a streaming
    aggregation, kept in the state store across restarts by the checkpoint;
    every micro-batch appends the complete count table as a new version.

    A row counts on its own day if that is at most `latest` before the newest day seen.
    What is older leaves the state, so this holds the keys of that time only, and rows
    that arrive after it are left out, repeated or not.

    The state lies in `state_parts` parts, as fixed by the first start. In every
    micro-batch each part's task reports to the driver on all parts, so what is sent
    grows with their square: raise it only if a part outgrows an executor's memory.
    """
    queries = []
    for kind, key in (("rows", ["report", "source_file", "sheet", "row_no", "day_start"]), ("files", ["report", "source_file", "sheet", "day_start"])):
        streams = {}
        for report, path in landing_dirs.items():
            reader = spark.readStream.schema(schemas[report])
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            streams[report] = reader.parquet(path)
        once = arrival_keys(streams).withWatermark("day_start", latest).dropDuplicates(key)
        day = F.expr("date_from_unix_date(CAST(unix_micros(day_start) / 86400000000 AS INT))").alias("arrival_day")
        counts = once.groupBy("report", day).agg(F.count(F.lit(1)).alias("n"))
        writer = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(_versioned_sink(f"{store_dir}/{kind}"))
            .option("checkpointLocation", f"{store_dir}/_checkpoint_{kind}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        with _state_parts(spark, state_parts):
            queries.append(writer.start())
    return queries


def current_arrivals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Files and rows landed per report and day, from the latest complete count tables."""

    def latest(kind: str) -> DataFrame:
        df = spark.read.parquet(f"{store_dir}/{kind}")
        # The newest complete count table: one value, used as a partition filter.
        top = df.select(F.max("epoch")).first()[0]
        return df.filter(F.col("epoch") == F.lit(top)).drop("epoch").dropDuplicates(["report", "arrival_day"])

    rows = latest("rows").withColumnRenamed("n", "n_rows")
    files = latest("files").withColumnRenamed("n", "n_files")
    joined = files.join(rows, ["report", "arrival_day"], "full_outer")
    return joined.select(
        "report",
        "arrival_day",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )
