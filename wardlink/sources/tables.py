"""The input tables by name, read from a folder of Parquet files or from the files that agencies deliver."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardlink.sources import geojson, shapefile, workbook

BOUNDARY_TABLES = ("base_districts", "base_wards", "city_districts", "city_wards", "city_ward_editions")
CENSUS_TABLES = ("census_population", "census_ages", "census_households")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, `<tables_dir>/<name>.parquet`, read lazily (columns pruned and filters pushed later)."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: `Tables(spark, path).base_wards`."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in BOUNDARY_TABLES or name in CENSUS_TABLES:
            # One read per table and job: the file listing and footer are read once.
            if name not in self._read:
                self._read[name] = read_table(self.spark, self.tables_dir, name)
            return self._read[name]
        raise AttributeError(name)


#: Properties of the delivered boundary features that the jobs use.
DISTRICT_PROPERTIES = ["name_1", "gid_2", "name_2", "type_2"]
WARD_PROPERTIES = ["gid_2", "gid_3", "name_3", "type_3"]


class DeliveredFiles:
    """The same tables as `Tables`, decoded from delivered files: one folder per table under `root`.

    `base_districts` and `base_wards` hold GeoJSON, `city_districts` and
    `city_wards` shapefile sets, the three census folders XLSX workbooks.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @cached_property
    def base_districts(self) -> DataFrame:
        return geojson.read_geojson(self.spark, f"{self.root}/base_districts", DISTRICT_PROPERTIES)

    @cached_property
    def base_wards(self) -> DataFrame:
        return geojson.read_geojson(self.spark, f"{self.root}/base_wards", WARD_PROPERTIES)

    @cached_property
    def city_districts(self) -> DataFrame:
        return shapefile.read_city_district_shapefiles(self.spark, f"{self.root}/city_districts")

    @cached_property
    def city_wards(self) -> DataFrame:
        return shapefile.read_city_ward_shapefiles(self.spark, f"{self.root}/city_wards")

    @cached_property
    def census_population(self) -> DataFrame:
        return workbook.read_population_workbooks(self.spark, f"{self.root}/census_population")

    @cached_property
    def census_ages(self) -> DataFrame:
        return workbook.read_age_workbooks(self.spark, f"{self.root}/census_ages")

    @cached_property
    def census_households(self) -> DataFrame:
        return workbook.read_household_workbooks(self.spark, f"{self.root}/census_households")
