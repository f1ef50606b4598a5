"""Boundary layers: clean the base layer, bring the replacement layer to lon/lat, patch, measure.

DataFrame-in, DataFrame-out functions; the `(spark, tables_dir)` jobs at the
bottom read the input tables and return the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink import rules
from wardlink.functions import geometry as G
from wardlink.functions import names as N
from wardlink.sources.tables import Tables

DISTRICT_ATTRS = ["city", "city_en", "dist_id", "district", "dist_title", "dist_en", "dist_title_en"]
WARD_ATTRS = DISTRICT_ATTRS + ["ward_id", "ward", "ward_title", "ward_en", "ward_title_en"]


def clean_base_name(raw: F.Column, fixes: dict[str, str]) -> F.Column:
    """Base-layer name: cut at '(' , strip a title prefix, then whole-value spelling fixes."""
    return N.recode_values(N.strip_title(N.strip_qualifier(raw)), fixes)


def clean_districts(base_districts: DataFrame, fixes: dict[str, str] | None = None) -> DataFrame:
    """Cleaned base district layer with names, canonical titles and ASCII keys."""
    fixes = rules.DISTRICT_NAME_FIXES if fixes is None else fixes
    named = base_districts.select(
        F.col("name_1").alias("city"),
        F.col("gid_2").alias("dist_id"),
        clean_base_name(F.col("name_2"), fixes).alias("district"),
        N.canonical_title("type_2").alias("dist_title"),
        "geometry",
    )
    return named.select(
        "city",
        N.ascii_key("city").alias("city_en"),
        "dist_id",
        "district",
        "dist_title",
        N.ascii_key("district").alias("dist_en"),
        N.ascii_key("dist_title").alias("dist_title_en"),
        "geometry",
    )


def clean_wards(
    base_wards: DataFrame,
    fixes: dict[str, str] | None = None,
    names_by_id: dict[str, str] | None = None,
) -> DataFrame:
    """Cleaned base ward layer: parent district id, ward id, name, title and keys."""
    fixes = rules.WARD_NAME_FIXES if fixes is None else fixes
    names_by_id = rules.WARD_NAME_BY_ID if names_by_id is None else names_by_id
    ward = clean_base_name(F.col("name_3"), fixes)
    for ward_id, name in names_by_id.items():
        ward = F.when(F.col("gid_3") == F.lit(ward_id), F.lit(name)).otherwise(ward)
    named = base_wards.select(
        F.col("gid_2").alias("dist_id"),
        F.col("gid_3").alias("ward_id"),
        ward.alias("ward"),
        N.canonical_title("type_3").alias("ward_title"),
        "geometry",
    )
    return named.select(
        "dist_id",
        "ward_id",
        "ward",
        "ward_title",
        N.ascii_key("ward").alias("ward_en"),
        N.ascii_key("ward_title").alias("ward_title_en"),
        "geometry",
    )


def ward_hierarchy(wards: DataFrame, districts: DataFrame) -> DataFrame:
    """Each cleaned ward with its district and province attributes (inner join on dist_id)."""
    attrs = districts.select(*DISTRICT_ATTRS)
    extra = [c for c in ("geometry", "area_sqm") if c in wards.columns]
    return wards.join(attrs, "dist_id", "inner").select(*WARD_ATTRS, *extra)


def clean_city_districts(city_districts: DataFrame) -> DataFrame:
    """Replacement districts in lon/lat with a name key comparable with the base `dist_en`."""
    return city_districts.select(
        N.english_label_key("dist_name", rules.REPLACEMENT_DISTRICT_WORD).alias("dist_en"),
        F.col("dist_id").alias("source_id"),
        G.utm_to_lonlat("geometry").alias("geometry"),
    )


def clean_city_wards(city_wards: DataFrame) -> DataFrame:
    """Replacement wards in lon/lat with ward and district name keys."""
    return city_wards.select(
        N.english_label_key("com_name", rules.REPLACEMENT_WARD_WORD).alias("ward_en"),
        N.english_label_key("dist_name", rules.REPLACEMENT_DISTRICT_WORD).alias("dist_en"),
        F.col("com_id").alias("source_id"),
        G.utm_to_lonlat("geometry").alias("geometry"),
    )


def split_region(df: DataFrame, region: str = rules.PATCH_REGION) -> tuple[DataFrame, DataFrame]:
    """(rows of the region, all other rows); a null city belongs to the others."""
    in_region = F.col("city").eqNullSafe(F.lit(region))
    return df.filter(in_region), df.filter(~in_region)


def patch_region(
    base: DataFrame,
    replacement: DataFrame,
    keys: list[str],
    attrs: list[str],
    value_cols: list[str],
    region: str = rules.PATCH_REGION,
    on_missing: str = "drop",
) -> DataFrame:
    """Swap the region's `value_cols` (geometry or area) for the replacement layer's.

    Region units take one row per replacement record with equal keys (inner
    join: two records give two rows); a unit with no record is dropped
    (`on_missing="drop"`) or keeps its own values (`"keep"`). Other rows are
    kept unchanged. Base ids and names are kept.
    """
    in_region, rest = split_region(base, region)
    patched = in_region.select(*attrs).join(replacement.select(*keys, *value_cols), keys, "inner")
    out = rest.select(*attrs, *value_cols).unionByName(patched.select(*attrs, *value_cols))
    if on_missing == "keep":
        missing = in_region.join(replacement.select(*keys).distinct(), keys, "left_anti")
        out = out.unionByName(missing.select(*attrs, *value_cols))
    elif on_missing != "drop":
        raise ValueError(f"on_missing must be 'drop' or 'keep', not {on_missing!r}")
    return out


def district_boundaries(base_districts: DataFrame, city_districts: DataFrame, on_missing: str = "drop") -> DataFrame:
    """Published district boundaries: cleaned base layer with the region's polygons replaced."""
    return patch_region(
        clean_districts(base_districts),
        clean_city_districts(city_districts),
        ["dist_en"],
        DISTRICT_ATTRS,
        ["geometry"],
        on_missing=on_missing,
    )


def _patched_wards(
    base_wards: DataFrame,
    base_districts: DataFrame,
    city_wards: DataFrame,
    value: str,
    region: str = rules.PATCH_REGION,
    on_missing: str = "drop",
) -> DataFrame:
    """Ward hierarchy with the region's wards replaced; `value` is "geometry" or "area_sqm".

    The region test is on the district's province, so the small district
    table is split first and every ward goes through exactly one branch: the
    others keep (and, for areas, measure) their own polygon, the region's take
    the replacement records'. No ward polygon is measured twice, and for areas
    no polygon is shuffled. A region ward
    without a record is dropped (`on_missing="drop"`, the published rule) or
    keeps its base polygon (`on_missing="keep"`).
    """
    if on_missing not in ("drop", "keep"):
        raise ValueError(f"on_missing must be 'drop' or 'keep', not {on_missing!r}")
    districts = clean_districts(base_districts).drop("geometry")
    in_region, rest = split_region(districts, region)
    wards = clean_wards(base_wards)
    # For areas, measure before the hierarchy join and drop the polygon, so a
    # sort-merge join (district table too large to broadcast) never shuffles
    # polygons; region wards measured here are dropped by the join.
    kept = ward_hierarchy(_with_area(wards) if value == "area_sqm" else wards, rest)
    region_wards = ward_hierarchy(wards.drop("geometry"), in_region)
    records = clean_city_wards(city_wards)
    if value == "area_sqm":
        records = _with_area(records)
    keys = ["dist_en", "ward_en"]
    patched = region_wards.join(records.select(*keys, value), keys, "inner")
    out = kept.select(*WARD_ATTRS, value).unionByName(patched.select(*WARD_ATTRS, value))
    if on_missing == "keep":
        missing = ward_hierarchy(wards, in_region).join(records.select(*keys).distinct(), keys, "left_anti")
        if value == "area_sqm":
            missing = _with_area(missing)
        out = out.unionByName(missing.select(*WARD_ATTRS, value))
    return out


def ward_boundaries(
    base_wards: DataFrame, base_districts: DataFrame, city_wards: DataFrame, on_missing: str = "drop"
) -> DataFrame:
    """Published ward boundaries: ward hierarchy with the region's polygons replaced."""
    return _patched_wards(base_wards, base_districts, city_wards, "geometry", on_missing=on_missing)


def _with_area(df: DataFrame) -> DataFrame:
    return df.withColumn("area_sqm", G.area_sqm("geometry")).drop("geometry")


def measured_district_boundaries(base_districts: DataFrame, city_districts: DataFrame) -> DataFrame:
    """District boundaries' attributes and area in m², without geometry.

    Areas are measured on each source layer before the patch join, so no
    polygon ever crosses a shuffle.
    """
    return patch_region(
        _with_area(clean_districts(base_districts)),
        _with_area(clean_city_districts(city_districts)),
        ["dist_en"],
        DISTRICT_ATTRS,
        ["area_sqm"],
    )


def measured_ward_boundaries(
    base_wards: DataFrame, base_districts: DataFrame, city_wards: DataFrame, on_missing: str = "drop"
) -> DataFrame:
    """Ward boundaries' attributes and area in m², without geometry (each polygon measured once)."""
    return _patched_wards(base_wards, base_districts, city_wards, "area_sqm", on_missing=on_missing)


def measured_ward_versions(
    base_wards: DataFrame, base_districts: DataFrame, layers: dict[str, DataFrame | None], region: str = rules.PATCH_REGION
) -> DataFrame:
    """Measured ward boundaries of several versions, named by the column `boundaries`.

    Each version patches the region's wards with its own replacement layer; None keeps
    the base layer's. Wards elsewhere are measured once and stand in every version.
    """
    in_region, rest = split_region(ward_hierarchy(_with_area(clean_wards(base_wards)), clean_districts(base_districts)), region)
    out = rest.withColumn("boundaries", F.explode(F.array(*map(F.lit, layers))))
    for name, layer in layers.items():
        wards = in_region
        if layer is not None:
            records = _with_area(clean_city_wards(layer)).select("dist_en", "ward_en", "area_sqm")
            wards = in_region.drop("area_sqm").join(records, ["dist_en", "ward_en"])
        out = out.unionByName(wards.withColumn("boundaries", F.lit(name)))
    return out


# Jobs of (spark, tables_dir) -------------------------------------------------


def clean_base_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned base district layer (names, titles, ASCII keys, geometry)."""
    return clean_districts(Tables(spark, tables_dir).base_districts)


def clean_base_wards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned base ward layer (names, titles, ASCII keys, geometry)."""
    return clean_wards(Tables(spark, tables_dir).base_wards)


def ward_hierarchy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned ward with its district and province attributes, before any patch."""
    t = Tables(spark, tables_dir)
    return ward_hierarchy(clean_wards(t.base_wards), clean_districts(t.base_districts))


def clean_city_districts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replacement district layer in lon/lat with its name key."""
    return clean_city_districts(Tables(spark, tables_dir).city_districts)


def clean_city_wards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replacement ward layer in lon/lat with its name keys."""
    return clean_city_wards(Tables(spark, tables_dir).city_wards)


def district_boundaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published district boundaries (region patched)."""
    t = Tables(spark, tables_dir)
    return district_boundaries(t.base_districts, t.city_districts)


def district_boundaries_keep_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District boundaries where a region district without a replacement record keeps its base polygon."""
    t = Tables(spark, tables_dir)
    return district_boundaries(t.base_districts, t.city_districts, on_missing="keep")


def ward_boundaries_keep_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward boundaries where a region ward without a replacement record keeps its base polygon."""
    t = Tables(spark, tables_dir)
    return ward_boundaries(t.base_wards, t.base_districts, t.city_wards, on_missing="keep")


def ward_boundaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published ward boundaries (hierarchy, region patched)."""
    t = Tables(spark, tables_dir)
    return ward_boundaries(t.base_wards, t.base_districts, t.city_wards)


def measure_ward_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area in m² (EPSG:6933) of every published ward boundary."""
    t = Tables(spark, tables_dir)
    return measured_ward_boundaries(t.base_wards, t.base_districts, t.city_wards)


def measure_district_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area in m² (EPSG:6933) of every published district boundary."""
    t = Tables(spark, tables_dir)
    return measured_district_boundaries(t.base_districts, t.city_districts)


def project_equal_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base ward boundaries reprojected to the equal-area cylindrical projection (EPSG:6933)."""
    wards = Tables(spark, tables_dir).base_wards
    return wards.select("gid_3", G.to_equal_area("geometry").alias("geometry"))


def equal_area_to_lonlat(projected: DataFrame) -> DataFrame:
    """Boundaries in EPSG:6933 back to lon/lat: (gid_3, geometry) in, same shape out."""
    return projected.select("gid_3", G.from_equal_area("geometry").alias("geometry"))
