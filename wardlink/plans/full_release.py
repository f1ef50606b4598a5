"""The whole release: two GeoJSON boundary outputs, then three census CSV outputs linked to them.

The census outputs read the boundary files written by the same run, so what
is published is linked to exactly the published polygons, and the written
files cut the lineage between the two halves. Each output is published whole
(staging folder, then rename); a rerun after a stop keeps finished outputs
and builds only the missing ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlink.functions import geometry as G
from wardlink.plans import boundaries as B
from wardlink.plans import census as C
from wardlink.plans import releases as R
from wardlink.session import new_scratch_path, shared_dir, store
from wardlink.sources import geojson
from wardlink.sources.publish import input_version, is_complete, publish, read_csv, write_csv
from wardlink.sources.tables import DeliveredFiles, Tables, table_path

INPUTS = ("base_districts", "base_wards", "city_districts", "city_wards", "census_population", "census_ages", "census_households")

OUTPUTS = [
    ("district_boundaries", "geojson"),
    ("ward_boundaries", "geojson"),
    ("ward_population", "csv"),
    ("youth_population", "csv"),
    ("household_sizes", "csv"),
]


def _csv_schema(columns: list[str]) -> T.StructType:
    doubles = {"area_sqm", "pop_density", "dense_15_34"}
    strings = set(R.WARD_LABELS) | {"ward_id", "dist_id"}
    fields = []
    for c in columns:
        t = T.DoubleType() if c in doubles else T.StringType() if c in strings else T.LongType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def _measured(boundaries: DataFrame) -> DataFrame:
    return boundaries.withColumn("area_sqm", G.area_sqm("geometry")).drop("geometry")


def run_release(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Build (or finish) the five outputs under `out_dir` and sum up each as it was written.

    Returns output, format, rows, ids (different boundaries named) and counted (people
    or households, null for boundaries).
    """
    t = Tables(spark, tables_dir)

    def geo(df: DataFrame):
        return lambda path: geojson.write_geojson(df, path)

    def csv(df: DataFrame):
        return lambda path: write_csv(df, path)

    dist_path, _ = publish(spark, out_dir, "district_boundaries", geo(B.district_boundaries(t.base_districts, t.city_districts)))
    ward_path, _ = publish(spark, out_dir, "ward_boundaries", geo(B.ward_boundaries(t.base_wards, t.base_districts, t.city_wards)))

    districts = geojson.read_geojson(spark, dist_path, B.DISTRICT_ATTRS, one_feature_per_line=True)
    wards = geojson.read_geojson(spark, ward_path, B.WARD_ATTRS, one_feature_per_line=True)
    measured_districts = _measured(districts)
    measured_wards = _measured(wards)
    if not all(is_complete(spark, f"{out_dir.rstrip('/')}/{name}") for name, _ in OUTPUTS):
        # Two outputs link to the wards; their outlines are read and measured once.
        measured_wards = store(measured_wards, "measured-wards")

    pop = R.ward_population_table(C.normalized_wards(t.census_population), measured_wards).select(*R.WARD_POPULATION_COLUMNS)
    youth = R.youth_table(C.youth_rows(t.census_ages), measured_districts).select(*R.YOUTH_COLUMNS)
    households = R.household_table(C.household_rows(t.census_households), measured_wards).select(*R.HOUSEHOLD_COLUMNS)
    pop_path, _ = publish(spark, out_dir, "ward_population", csv(pop))
    youth_path, _ = publish(spark, out_dir, "youth_population", csv(youth))
    hh_path, _ = publish(spark, out_dir, "household_sizes", csv(households))

    paths = {"ward_population": pop_path, "youth_population": youth_path, "household_sizes": hh_path}
    schemas = {"ward_population": R.WARD_POPULATION_COLUMNS, "youth_population": R.YOUTH_COLUMNS,
               "household_sizes": R.HOUSEHOLD_COLUMNS}
    counted = {"ward_population": ["total"], "youth_population": ["total_15_34"], "household_sizes": C.HOUSEHOLD_CLASSES}
    boundaries = {"district_boundaries": measured_districts, "ward_boundaries": measured_wards}
    found = []
    for name, fmt in OUTPUTS:
        key = "dist_id" if name in ("district_boundaries", "youth_population") else "ward_id"
        if fmt == "geojson":
            written = boundaries[name]
        else:
            written = read_csv(spark, paths[name], _csv_schema(schemas[name]))
        figures = [F.coalesce(c, F.lit(0)) for c in counted.get(name, [])]
        total = F.coalesce(F.sum(reduce(Column.__add__, figures)), F.lit(0)) if figures else F.lit(None).cast("bigint")
        found.append((name, fmt, *written.agg(F.count(F.lit(1)), F.count_distinct(key), total).first()))
    return spark.createDataFrame(found, "output string, format string, rows bigint, ids bigint, counted bigint")


def release_from_files(spark: SparkSession, files_dir: str, out_dir: str) -> DataFrame:
    """Build the five outputs from delivered GeoJSON, shapefiles and workbooks (see `DeliveredFiles`).

    The files are decoded once and kept as Parquet under the shared folder, since
    an archive must be read whole even where a job needs two of its columns.
    """
    delivered, tables = DeliveredFiles(spark, files_dir), new_scratch_path(spark, "decoded-files")
    for name in INPUTS:
        getattr(delivered, name).write.parquet(table_path(tables, name))
    return run_release(spark, tables, out_dir)


def release_dir(spark: SparkSession, tables_dir: str) -> str:
    """Output folder for the present input tables, under the shared folder: a rerun resumes it, changed inputs get a new one."""
    return f"{shared_dir(spark)}/wardlink-release-{input_version(spark, tables_dir, INPUTS)}"


def full_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both boundary outputs, then the three census outputs from them; safe to rerun after a stop."""
    return run_release(spark, tables_dir, release_dir(spark, tables_dir)).select("output", "format", "rows")


# Single outputs: each job writes its table and returns the rows as they were written. ----------


def _write_features(rows: DataFrame, path: str) -> DataFrame:
    geojson.write_geojson(rows, path)
    properties = [c for c in rows.columns if c != "geometry"]
    return geojson.read_geojson(rows.sparkSession, path, properties, one_feature_per_line=True)


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)


def write_district_boundaries(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the published district boundaries as GeoJSON to `path`, by default a new folder under the shared one."""
    return _write_features(B.district_boundaries_job(spark, tables_dir), path or new_scratch_path(spark, "district-boundaries"))


def write_ward_boundaries(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the published ward boundaries as GeoJSON to `path`, by default a new folder under the shared one."""
    return _write_features(B.ward_boundaries_job(spark, tables_dir), path or new_scratch_path(spark, "ward-boundaries"))


def write_ward_population(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the published ward population as CSV to `path`, by default a new folder under the shared one."""
    return _write_table(R.ward_population_release(spark, tables_dir), path or new_scratch_path(spark, "ward-population"))


def write_youth_population(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the published district youth population as CSV to `path`, by default a new folder under the shared one."""
    return _write_table(R.district_youth_release(spark, tables_dir), path or new_scratch_path(spark, "youth-population"))


def write_household_sizes(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the published ward household table as CSV to `path`, by default a new folder under the shared one."""
    return _write_table(R.ward_household_release(spark, tables_dir), path or new_scratch_path(spark, "household-sizes"))
