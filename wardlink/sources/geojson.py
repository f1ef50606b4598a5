"""GeoJSON in and out of feature tables.

Writing: each feature is serialised in the JVM (`to_json` for properties and
coordinates); only the FeatureCollection header and footer are added per
partition, so every output file is one valid FeatureCollection with one
feature per line. Reading: a FeatureCollection of any layout is cut at its braces,
so that many tasks share a large file, and running totals of quotes and braces tell
where features begin; files with one feature per line (the layout written here, or
GeoJSON text sequences) are read line by line.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlink.functions.geometry import GEOMETRY, WGS84
from wardlink.session import store

_COLLECTION_HEAD = '{"type":"FeatureCollection","features":['
_COLLECTION_TAIL = "]}"

_POLYGON = "array<array<array<double>>>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"


def _coords(polygons: Column) -> Column:
    return F.transform(polygons, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.array(v["x"], v["y"]))))


def geometry_json(geom: str | Column) -> Column:
    """GeoJSON geometry text: Polygon for one polygon, MultiPolygon otherwise, null for null."""
    g = F.col(geom) if isinstance(geom, str) else geom
    coords = _coords(g["polygons"])
    polygon = F.concat(F.lit('{"type":"Polygon","coordinates":'), F.to_json(F.get(coords, 0)), F.lit("}"))
    multi = F.concat(F.lit('{"type":"MultiPolygon","coordinates":'), F.to_json(coords), F.lit("}"))
    return F.when(g.isNull() | g["polygons"].isNull(), F.lit("null")).when(F.size(g["polygons"]) == 1, polygon).otherwise(multi)


def feature_json(df: DataFrame, geometry_col: str = "geometry") -> DataFrame:
    """One GeoJSON Feature per row as column `value`: all other columns are properties, nulls kept."""
    props = [c for c in df.columns if c != geometry_col]
    properties = F.to_json(F.struct(*props), {"ignoreNullFields": "false"})
    feature = F.concat(
        F.lit('{"type":"Feature","properties":'), properties, F.lit(',"geometry":'), geometry_json(geometry_col), F.lit("}")
    )
    return df.select(feature.alias("value"))


def _wrap_collection(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first = True
    yield pd.DataFrame({"value": [_COLLECTION_HEAD]})
    for batch in batches:
        if batch.empty:
            continue
        lines = batch["value"].copy()
        if first:
            lines.iloc[1:] = "," + lines.iloc[1:]
            first = False
        else:
            lines = "," + lines
        yield pd.DataFrame({"value": lines})
    yield pd.DataFrame({"value": [_COLLECTION_TAIL]})


def write_geojson(df: DataFrame, path: str, geometry_col: str = "geometry", layout: str = "collection", mode: str = "errorifexists") -> None:
    """Write a feature table as UTF-8 GeoJSON text files under `path`.

    layout "collection": one FeatureCollection per output file, one feature per
    line; layout "lines": newline-delimited Features (GeoJSON text sequence).
    """
    lines = feature_json(df, geometry_col)
    if layout == "collection":
        lines = lines.mapInPandas(_wrap_collection, "value string")
    elif layout != "lines":
        raise ValueError(f"unknown layout {layout!r}")
    lines.write.mode(mode).option("encoding", "UTF-8").text(path)


def _to_polygons(feature: Column, gtype: Column) -> Column:
    """The polygons of a feature's text; null for any other type of geometry."""

    def coordinates(layout: str) -> Column:
        return F.from_json(feature, f"geometry struct<coordinates: {layout}>")["geometry"]["coordinates"]

    polygons = F.when(gtype == "MultiPolygon", coordinates(_MULTIPOLYGON)).when(gtype == "Polygon", F.array(coordinates(_POLYGON)))
    return F.transform(polygons, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y")))))


def _features_to_rows(features: DataFrame, properties: Sequence[str], srid: int | None) -> DataFrame:
    """The named properties and the geometry of each feature, given as text in column `value`; other objects are left out."""
    texts = T.StructType([T.StructField(p, T.StringType()) for p in properties])
    kind = T.StructType([T.StructField("type", T.StringType())])
    schema = T.StructType([*kind, T.StructField("properties", texts), T.StructField("geometry", kind)])
    parsed = features.select("value", F.from_json("value", schema).alias("f")).filter(F.col("f.type") == "Feature")
    # The polygons are a column of their own, so that their text is parsed only once.
    parsed = parsed.select("f", _to_polygons(F.col("value"), F.col("f.geometry.type")).alias("polygons"))
    geometry = F.when(F.col("polygons").isNotNull(), F.struct(F.lit(srid).cast("int").alias("srid"), "polygons")).cast(GEOMETRY)
    return parsed.select(*[F.col("f.properties")[p].alias(p) for p in properties], geometry.alias("geometry"))


def _running(rows: DataFrame, column: str) -> DataFrame:
    """Replace a column by its sum over all earlier rows of the file.

    Each block of a file sums its own rows; only one number per block is summed over
    the whole file.
    """
    block = ["file", "part"]
    totals = rows.groupBy(*block).agg(F.sum(column).alias("total"))
    earlier = F.coalesce(F.sum("total").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.sum(column).over(Window.partitionBy(*block).orderBy("place")) - F.col(column)
    return rows.withColumn(column, within).join(totals.select(*block, earlier.alias("earlier")), block).withColumn(column, F.col(column) + F.col("earlier")).drop("earlier")


def _split_features(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The text of each object directly within a collection, features among them, as column `value`.

    The files are read in pieces that end before an opening brace. Whether a piece
    begins within a string depends on the quotes before it, and how deep it lies on
    the braces outside strings before it.
    """
    # A brace within a string ends a piece too, but no escaped character does.
    text = spark.read.option("lineSep", "{").text(list(paths))
    pieces = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"), "value")
    # All that counts are the quotes and closing braces, a small part of a text full of coordinates.
    marks = F.regexp_replace("value", r'(?s)\\.|[^"}\\]+', "")
    pieces = store(pieces.withColumn("marks", marks).withColumn("quotes", F.length("marks") - F.length(F.replace("marks", F.lit('"')))), "geojson-pieces")

    inside = F.col("quotes") % 2 == 1
    outside = F.regexp_replace(F.when(inside, F.concat(F.lit('"'), "marks")).otherwise(F.col("marks")), r'"[^"]*("|\z)', "")
    closed = F.length(outside) - F.length(F.replace(outside, F.lit("}")))
    # The brace before a piece opens an object, except before the first piece of a file.
    first = (F.col("part") == 0) & (F.col("place") == F.min("place").over(Window.partitionBy("file", "part")))
    opens = F.when(inside | first, 0).otherwise(1)
    depths = _running(pieces.select("file", "part", "place", "marks", "quotes"), "quotes")
    depths = store(depths.select("file", "part", "place", opens.alias("opens"), (opens - closed).alias("depth")), "geojson-depths")
    starts = _running(depths, "depth").withColumn("start", ((F.col("depth") == 1) & (F.col("opens") == 1)).cast("int"))
    numbered = _running(starts.select("file", "part", "place", "start", F.col("start").alias("feature")), "feature")
    numbered = numbered.select("file", "part", "place", (F.col("feature") + F.col("start")).alias("feature")).where("feature > 0")
    parts = pieces.select("file", "part", "place", "value").join(numbered, ["file", "part", "place"]).groupBy("file", "feature")
    parts = parts.agg(F.array_sort(F.collect_list(F.struct("part", "place", "value"))).alias("parts"))
    return parts.select(F.concat(F.lit("{"), F.array_join("parts.value", "{")).alias("value"))


def read_geojson(
    spark: SparkSession,
    paths: str | Sequence[str],
    properties: Sequence[str],
    srid: int | None = WGS84,
    one_feature_per_line: bool = False,
) -> DataFrame:
    """Read GeoJSON files into one row per feature: the named properties as strings, then geometry.

    Missing or null properties give null and unknown ones are ignored.
    Polygon and MultiPolygon geometries may be mixed; both become the
    multi-polygon struct. With `one_feature_per_line`, files are read as text
    lines (collection head and tail lines are skipped) and split across tasks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if one_feature_per_line:
        text = spark.read.text(paths).select(F.ltrim(F.ltrim("value"), F.lit("\x1e,")).alias("value"))
        lines = text.filter(F.col("value").startswith("{") & ~F.col("value").startswith(_COLLECTION_HEAD))
        return _features_to_rows(lines, properties, srid)
    return _features_to_rows(_split_features(spark, paths), properties, srid)
