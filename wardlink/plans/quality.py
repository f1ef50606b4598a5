"""Data-quality checks on the census reports and boundary layers.

These explain why a census row does not link or why a figure looks wrong:
subtotals against their leaves, row accounting per workbook, repeated units,
hidden text defects, broken geometry, colliding name keys and patch coverage.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlink import rules
from wardlink.functions import geometry as G
from wardlink.functions import names as N
from wardlink.operators.reports import REPORT_KEY, SHEET_KEY, contains_marker, fill_down
from wardlink.plans import boundaries as B
from wardlink.plans import census as C
from wardlink.session import shared_dir
from wardlink.sources.publish import input_version, publish
from wardlink.sources.tables import Tables

MARKER = rules.SUBTOTAL_MARKER


def subtotals_vs_leaves(census_population: DataFrame, measures=("total", "urban", "rural")) -> DataFrame:
    """Each subtotal row of the ward population workbooks against the sum of the leaf rows it covers.

    Marker in province: the subtotal covers the whole sheet (level 'sheet');
    in district: the same (level 'province'); in ward: the sheet's leaf rows
    with the same filled district (level 'district'). Leaf sums count blanks
    as 0; repeated leaf lines count each time.
    """
    filled = fill_down(census_population, ["province", "district"])
    level = (
        F.when(contains_marker("province"), "sheet")
        .when(contains_marker("district"), "province")
        .when(contains_marker("ward"), "district")
    )
    tagged = filled.withColumn("level", level)
    leaves = tagged.filter(F.col("level").isNull())
    sums = [F.sum(F.coalesce(F.col(m), F.lit(0))).alias(f"_leaf_{m}") for m in measures]
    per_sheet = leaves.groupBy(*SHEET_KEY).agg(*sums)
    per_district = leaves.groupBy(*SHEET_KEY, "district").agg(*sums)
    subs = tagged.filter(F.col("level").isNotNull())
    sheet_level = subs.filter(F.col("level") != "district").join(per_sheet, list(SHEET_KEY), "left")
    s, d = subs.filter(F.col("level") == "district").alias("s"), per_district.alias("d")
    cond = (F.col("s.source_file") == F.col("d.source_file")) & (F.col("s.sheet") == F.col("d.sheet")) & (
        F.col("s.district") == F.col("d.district")
    )
    district_level = s.join(d, cond, "left").select("s.*", *[F.col(f"d._leaf_{m}") for m in measures])
    both = sheet_level.select(*REPORT_KEY, "level", *measures, *[f"_leaf_{m}" for m in measures]).unionByName(
        district_level.select(*REPORT_KEY, "level", *measures, *[f"_leaf_{m}" for m in measures])
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(m).alias("reported"),
                    F.coalesce(F.col(f"_leaf_{m}"), F.lit(0)).cast("bigint").alias("leaf_sum"),
                )
                for m in measures
            ]
        )
    )
    out = both.select(*REPORT_KEY, "level", stacked.alias("_m"))
    return out.select(
        *REPORT_KEY,
        "level",
        "_m.measure",
        "_m.reported",
        "_m.leaf_sum",
        (F.col("_m.reported") - F.col("_m.leaf_sum")).alias("diff"),
    )


REPORT_MEASURES = {
    "population": ["total", "urban", "rural"],
    "ages": ["total", "urban_total", *C.URBAN_AGES, "rural_total", *C.RURAL_AGES],
    "households": ["total", "urban_total", *C.URBAN_SIZES, "rural_total", *C.RURAL_SIZES],
}
REPORT_TESTS = {
    "population": ("province", "district"),
    "ages": ("province",),
    "households": ("province", "district"),
}


def row_audit(report: str, table: DataFrame) -> DataFrame:
    """Row accounting of one report per (source_file, sheet): read, distinct, dropped, kept, blank."""
    measures = REPORT_MEASURES[report]
    raw = table.groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("rows_in"), F.max("file_time").alias("file_time"))
    filled = fill_down(table.select(*REPORT_KEY, "province", "district", *measures), ["province", "district"])
    dropped = F.lit(False)
    for c in REPORT_TESTS[report]:
        dropped = dropped | contains_marker(c)
    blank = F.lit(False)
    for m in measures:
        blank = blank | F.col(m).isNull()
    per = filled.groupBy(*SHEET_KEY).agg(
        F.count(F.lit(1)).alias("rows_distinct"),
        F.sum(F.when(dropped, 1).otherwise(0)).cast("bigint").alias("rows_dropped"),
        F.sum(F.when(~dropped & blank, 1).otherwise(0)).cast("bigint").alias("rows_blank"),
    )
    out = raw.join(per, list(SHEET_KEY), "inner")
    return out.select(
        F.lit(report).alias("report"),
        *SHEET_KEY,
        "file_time",
        "rows_in",
        "rows_distinct",
        "rows_dropped",
        (F.col("rows_distinct") - F.col("rows_dropped")).alias("rows_kept"),
        "rows_blank",
    )


def repeated_units(normalized_wards: DataFrame) -> DataFrame:
    """Census wards listed more than once (nulls equal), with how many figure sets and files they have."""
    key = ["city", "district", "ward", "city_title", "dist_title", "ward_title"]
    agg = normalized_wards.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("total", "urban", "rural")).alias("n_figures"),
        F.count_distinct("source_file").alias("n_files"),
    )
    return agg.filter(F.col("n_rows") >= 2)


@F.pandas_udf(T.BooleanType())
def _not_nfc(labels: pd.Series) -> pd.Series:
    return labels.map(lambda s: None if s is None else not unicodedata.is_normalized("NFC", s))


def label_defects(tables: list[DataFrame], level_cols=("province", "district", "ward")) -> DataFrame:
    """Distinct census labels with hidden text defects, counted over deduplicated workbook cells.

    Cell flags are computed in the JVM; only the NFC test runs in Python, once
    per distinct label (Arrow batches), after the cells are counted.
    """
    cells = None
    for table in tables:
        cols = [c for c in level_cols if c in table.columns]
        rows = table.dropDuplicates(list(REPORT_KEY))
        exploded = rows.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("label"))
        cells = exploded if cells is None else cells.unionByName(exploded)
    counted = (
        cells.filter(F.col("label").isNotNull() & ~contains_marker("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )
    nbsp = F.col("label").contains("\u00a0")
    double_space = F.col("label").contains("  ")
    edge = (
        F.col("label").startswith(" ")
        | F.col("label").endswith(" ")
        | F.col("label").startswith("\u00a0")
        | F.col("label").endswith("\u00a0")
    )
    length = F.char_length("label").cast("int")
    flagged = counted.select(
        "label",
        "n_cells",
        nbsp.alias("nbsp"),
        double_space.alias("double_space"),
        edge.alias("edge_space"),
        length.alias("length"),
    ).withColumn("not_nfc", _not_nfc("label"))
    keep = F.col("not_nfc") | F.col("nbsp") | F.col("double_space") | F.col("edge_space") | (F.col("length") > 100)
    return flagged.filter(keep).select("label", "n_cells", "not_nfc", "nbsp", "double_space", "edge_space", "length")


def with_problems(df: DataFrame) -> DataFrame:
    """Add `problems` to each feature: an array of (problem, n_rings), empty for a clean one."""
    rings = lambda name, found, n=F.lit(1): F.when(found, F.struct(F.lit(name).alias("problem"), n.cast("bigint").alias("n_rings")))
    several = lambda name, n: rings(name, n > 0, n)
    v = F.col("_validity")
    problems = F.array(
        rings("null", v["is_null"]),
        rings("empty", v["is_empty"]),
        several("short_ring", v["short_rings"]),
        several("open_ring", v["open_rings"]),
        several("bad_number", v["bad_rings"]),
        rings("zero_area", v["zero_area"]),
    )
    return df.withColumn("_validity", G.validity("geometry")).withColumn("problems", F.array_compact(problems)).drop("_validity")


LAYER_IDS = {"base_districts": "gid_2", "base_wards": "gid_3", "city_districts": "dist_id", "city_wards": "com_id"}


def write_quarantine(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Publish each layer with its failing features apart from the clean ones and return the problem list.

    Outputs `<out>/<layer>` (Parquet, all columns of the layer and `problems`),
    split into the folders `failing=false` and `failing=true`. Every polygon is
    checked once, as its row is written; the list is read from the failing rows.
    Each output is published whole; finished ones are kept when the job runs again.
    """
    t = Tables(spark, tables_dir)
    listed = []
    for layer, id_col in LAYER_IDS.items():
        checked = with_problems(getattr(t, layer)).withColumn("failing", F.size("problems") > 0)
        path, _ = publish(spark, out_dir, layer, lambda path, df=checked: df.write.partitionBy("failing").parquet(path))
        failing = spark.read.schema(checked.schema).parquet(path).where("failing")
        listed.append(failing.select(F.lit(layer).alias("layer"), F.col(id_col).alias("id"), F.explode("problems").alias("p")).select("layer", "id", "p.*"))
    return reduce(DataFrame.unionByName, listed)


def quarantine_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the quarantine outputs of the present boundary layers, under the shared folder."""
    return f"{shared_dir(spark)}/wardlink-quarantine-{input_version(spark, tables_dir, tuple(LAYER_IDS))}"


def bounding_boxes(base_districts: DataFrame, base_wards: DataFrame) -> DataFrame:
    """Bounding box of every base district and ward."""
    d = base_districts.select(F.lit("district").alias("level"), F.col("gid_2").alias("id"), G.bbox("geometry").alias("b"))
    w = base_wards.select(F.lit("ward").alias("level"), F.col("gid_3").alias("id"), G.bbox("geometry").alias("b"))
    return d.unionByName(w).select("level", "id", "b.min_x", "b.min_y", "b.max_x", "b.max_y")


def key_collisions(hierarchy: DataFrame) -> DataFrame:
    """Wards of one district whose ASCII keys collide (loose matching cannot tell them apart)."""
    key = ["city_en", "dist_en", "ward_en"]
    complete = F.col("city_en").isNotNull() & F.col("dist_en").isNotNull() & F.col("ward_en").isNotNull()
    agg = hierarchy.filter(complete).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_wards"),
        F.array_sort(F.collect_list("ward_id")).alias("ward_ids"),
        F.count_distinct("ward_title").alias("n_titles"),
    )
    return agg.filter(F.col("n_wards") >= 2)


def titles_in_use(base_districts: DataFrame, base_wards: DataFrame) -> DataFrame:
    """Every raw title of the base layers with its canonical form and number of units."""
    d = base_districts.groupBy(F.col("type_2").alias("raw_title")).agg(F.count(F.lit(1)).alias("n_units"))
    w = base_wards.groupBy(F.col("type_3").alias("raw_title")).agg(F.count(F.lit(1)).alias("n_units"))
    both = d.select(F.lit("district").alias("level"), "*").unionByName(w.select(F.lit("ward").alias("level"), "*"))
    return both.select("level", "raw_title", N.canonical_title("raw_title").alias("canonical"), "n_units")


def coverage(base_wards: DataFrame, base_districts: DataFrame, city_wards: DataFrame, region: str = rules.PATCH_REGION) -> DataFrame:
    """Which region wards the replacement layer covers, misses or duplicates, and unmatched records."""
    hierarchy = B.ward_hierarchy(B.clean_wards(base_wards).drop("geometry"), B.clean_districts(base_districts).drop("geometry"))
    base = hierarchy.filter(F.col("city") == F.lit(region)).select(F.col("ward_id").alias("id"), "dist_en", "ward_en")
    records = B.clean_city_wards(city_wards).select(F.col("source_id").alias("id"), "dist_en", "ward_en")
    keys = ["dist_en", "ward_en"]
    rec_counts = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    base_counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def side(df: DataFrame, counts: DataFrame, name: str) -> DataFrame:
        a, c = df.alias("a"), counts.alias("c")
        cond = (F.col("a.dist_en") == F.col("c.dist_en")) & (F.col("a.ward_en") == F.col("c.ward_en"))
        return a.join(c, cond, "left").select(
            F.lit(name).alias("side"), "a.id", "a.dist_en", "a.ward_en", F.coalesce(F.col("c.n"), F.lit(0)).alias("n_matches")
        )

    return side(base, rec_counts, "base").unionByName(side(records, base_counts, "replacement"))


def area_change(base_districts: DataFrame, city_districts: DataFrame, region: str = rules.PATCH_REGION) -> DataFrame:
    """Each region district's base area against the total area of the replacement polygons that replace it."""
    base = B.clean_districts(base_districts).filter(F.col("city") == F.lit(region))
    base = base.select("dist_id", "district", "dist_en", G.area_sqm("geometry").alias("base_area_sqm"))
    recs = B.clean_city_districts(city_districts).select("dist_en", G.area_sqm("geometry").alias("_area"))
    per_key = recs.groupBy("dist_en").agg(F.count(F.lit(1)).alias("n_records"), F.coalesce(F.sum("_area"), F.lit(0.0)).alias("new_area_sqm"))
    b, r = base.alias("b"), per_key.alias("r")
    joined = b.join(r, F.col("b.dist_en") == F.col("r.dist_en"), "left")
    n = F.coalesce(F.col("r.n_records"), F.lit(0)).cast("bigint")
    new_area = F.when(n > 0, F.col("r.new_area_sqm"))
    ratio = F.when(F.col("b.base_area_sqm") != 0, new_area / F.col("b.base_area_sqm"))
    return joined.select("b.dist_id", "b.district", "b.base_area_sqm", n.alias("n_records"), new_area.alias("new_area_sqm"), ratio.alias("ratio"))


def district_vs_ward_area(base_districts: DataFrame, base_wards: DataFrame) -> DataFrame:
    """Each base district's area against the summed area of its wards, before any patch.

    Ward areas are summed per district first (partial aggregation), so only
    one small row per district meets the district table.
    """
    wards = base_wards.select("gid_2", G.area_sqm("geometry").alias("_a")).groupBy("gid_2").agg(
        F.coalesce(F.sum("_a"), F.lit(0.0)).alias("ward_area"), F.count(F.lit(1)).alias("n_wards")
    )
    dists = base_districts.select(F.col("gid_2").alias("dist_id"), G.area_sqm("geometry").alias("district_area"))
    d, w = dists.alias("d"), wards.alias("w")
    joined = d.join(w, F.col("d.dist_id") == F.col("w.gid_2"), "left")
    ward_area = F.coalesce(F.col("w.ward_area"), F.lit(0.0))
    ratio = F.when(F.col("d.district_area") != 0, ward_area / F.col("d.district_area"))
    return joined.select(
        "d.dist_id", "d.district_area", ward_area.alias("ward_area"), F.coalesce(F.col("w.n_wards"), F.lit(0)).alias("n_wards"), ratio.alias("ratio")
    )


# Jobs of (spark, tables_dir) -------------------------------------------------


def subtotal_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subtotal row of the ward population workbooks against the leaves it covers."""
    return subtotals_vs_leaves(Tables(spark, tables_dir).census_population)


def report_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row accounting of all three census reports per workbook sheet."""
    t = Tables(spark, tables_dir)
    return (
        row_audit("population", t.census_population)
        .unionByName(row_audit("ages", t.census_ages))
        .unionByName(row_audit("households", t.census_households))
    )


def conflicting_census_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census wards listed more than once and whether their figures disagree."""
    return repeated_units(C.normalized_wards(Tables(spark, tables_dir).census_population))


def label_hygiene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census labels with decomposed accents, odd spaces or overlong text."""
    t = Tables(spark, tables_dir)
    return label_defects([t.census_population, t.census_ages, t.census_households])


def geometry_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, empty, unclosed, short, non-finite or zero-area geometry in all four layers.

    The failing features are also kept apart from the clean ones, as
    quarantine tables under the shared folder (see `write_quarantine`).
    """
    return write_quarantine(spark, tables_dir, quarantine_dir(spark, tables_dir))


def boundary_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of every base district and ward."""
    t = Tables(spark, tables_dir)
    return bounding_boxes(t.base_districts, t.base_wards)


def boundary_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area centroid (label point) of every base ward."""
    wards = Tables(spark, tables_dir).base_wards
    return wards.select("gid_3", G.centroid("geometry").alias("c")).select("gid_3", "c.x", "c.y")


def name_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wards of one district whose ASCII name keys collide."""
    t = Tables(spark, tables_dir)
    return key_collisions(B.ward_hierarchy(B.clean_wards(t.base_wards).drop("geometry"), B.clean_districts(t.base_districts).drop("geometry")))


def title_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw administrative titles of the base layers, their canonical form and use counts."""
    t = Tables(spark, tables_dir)
    return titles_in_use(t.base_districts, t.base_wards)


def patch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region wards covered, missed or duplicated by the replacement layer, and unmatched records."""
    t = Tables(spark, tables_dir)
    return coverage(t.base_wards, t.base_districts, t.city_wards)


def patch_area_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region district areas before and after the patch."""
    t = Tables(spark, tables_dir)
    return area_change(t.base_districts, t.city_districts)


def ward_district_area_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base district area against the summed area of its wards."""
    t = Tables(spark, tables_dir)
    return district_vs_ward_area(t.base_districts, t.base_wards)


# Reference SQL (DuckDB) for some of the checks above, used to test them. ----------------------


def _title_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN starts_with(lower({col}), '{k}') THEN '{v}'" for k, v in rules.TITLE_RULES)
    return f"CASE {whens} ELSE {col} END"


TITLE_VOCABULARY_SQL = f"""
SELECT 'district' AS level, type_2 AS raw_title, {_title_case_sql("type_2")} AS canonical, count(*) AS n_units
FROM base_districts GROUP BY type_2
UNION ALL
SELECT 'ward' AS level, type_3 AS raw_title, {_title_case_sql("type_3")} AS canonical, count(*) AS n_units
FROM base_wards GROUP BY type_3
"""


def _bbox_sql(level: str, table: str, id_col: str) -> str:
    verts = "flatten(flatten(geometry.polygons))"
    return (
        f"SELECT '{level}' AS level, {id_col} AS id, "
        f"list_min(list_transform({verts}, lambda v: v.x)) AS min_x, list_min(list_transform({verts}, lambda v: v.y)) AS min_y, "
        f"list_max(list_transform({verts}, lambda v: v.x)) AS max_x, list_max(list_transform({verts}, lambda v: v.y)) AS max_y "
        f"FROM {table}"
    )


BOUNDARY_BBOX_SQL = _bbox_sql("district", "base_districts", "gid_2") + "\nUNION ALL\n" + _bbox_sql("ward", "base_wards", "gid_3")


def _audit_sql(report: str, table: str, tested: list[str], measures: list[str]) -> str:
    dropped = " OR ".join(f"coalesce(contains({c}, '{MARKER}'), false)" for c in tested)
    blank = " OR ".join(f"{m} IS NULL" for m in measures)
    return f"""
SELECT '{report}' AS report, r.source_file, r.sheet, r.file_time, r.rows_in, f.rows_distinct, f.rows_dropped,
       f.rows_distinct - f.rows_dropped AS rows_kept, f.rows_blank
FROM (SELECT source_file, sheet, count(*) AS rows_in, max(file_time) AS file_time FROM {table} GROUP BY ALL) r
JOIN (
    SELECT source_file, sheet, count(*) AS rows_distinct,
           CAST(sum(CASE WHEN {dropped} THEN 1 ELSE 0 END) AS BIGINT) AS rows_dropped,
           CAST(sum(CASE WHEN NOT ({dropped}) AND ({blank}) THEN 1 ELSE 0 END) AS BIGINT) AS rows_blank
    FROM (
        SELECT * REPLACE (
            last_value(province IGNORE NULLS) OVER sheet_rows AS province,
            last_value(district IGNORE NULLS) OVER sheet_rows AS district)
        FROM (SELECT DISTINCT ON (source_file, sheet, row_no) * FROM {table})
        WINDOW sheet_rows AS (PARTITION BY source_file, sheet ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    ) GROUP BY ALL
) f USING (source_file, sheet)
"""


REPORT_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    _audit_sql(report, table, list(REPORT_TESTS[report]), REPORT_MEASURES[report])
    for report, table in (("population", "census_population"), ("ages", "census_ages"), ("households", "census_households"))
)

SUBTOTAL_CONSISTENCY_SQL = f"""
WITH filled AS (
    SELECT * REPLACE (
        last_value(province IGNORE NULLS) OVER sheet_rows AS province,
        last_value(district IGNORE NULLS) OVER sheet_rows AS district)
    FROM (SELECT DISTINCT ON (source_file, sheet, row_no) * FROM census_population)
    WINDOW sheet_rows AS (PARTITION BY source_file, sheet ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), tagged AS (
    SELECT *, CASE WHEN coalesce(contains(province, '{MARKER}'), false) THEN 'sheet'
                   WHEN coalesce(contains(district, '{MARKER}'), false) THEN 'province'
                   WHEN coalesce(contains(ward, '{MARKER}'), false) THEN 'district' END AS level
    FROM filled
), measures AS (
    SELECT source_file, sheet, row_no, level, district, m.measure, m.value
    FROM tagged, (SELECT unnest([
        {{'measure': 'total', 'value': total}}, {{'measure': 'urban', 'value': urban}}, {{'measure': 'rural', 'value': rural}}]) AS m)
)
SELECT s.source_file, s.sheet, s.row_no, s.level, s.measure, s.value AS reported,
       CAST(coalesce((SELECT sum(coalesce(l.value, 0)) FROM measures l
                       WHERE l.level IS NULL AND l.source_file = s.source_file AND l.sheet = s.sheet AND l.measure = s.measure
                         AND (s.level <> 'district' OR l.district = s.district)), 0) AS BIGINT) AS leaf_sum,
       s.value - CAST(coalesce((SELECT sum(coalesce(l.value, 0)) FROM measures l
                       WHERE l.level IS NULL AND l.source_file = s.source_file AND l.sheet = s.sheet AND l.measure = s.measure
                         AND (s.level <> 'district' OR l.district = s.district)), 0) AS BIGINT) AS diff
FROM measures s
WHERE s.level IS NOT NULL
"""


def _label_cells_sql(table: str, columns: list[str]) -> str:
    cells = " UNION ALL ".join(f"SELECT {c} AS label FROM rows_{table}" for c in columns)
    return f"rows_{table} AS (SELECT DISTINCT ON (source_file, sheet, row_no) * FROM {table}), cells_{table} AS ({cells})"


LABEL_HYGIENE_SQL = f"""
WITH {_label_cells_sql("census_population", ["province", "district", "ward"])},
     {_label_cells_sql("census_ages", ["province", "district"])},
     {_label_cells_sql("census_households", ["province", "district", "ward"])},
cells AS (
    SELECT label FROM cells_census_population
    UNION ALL SELECT label FROM cells_census_ages
    UNION ALL SELECT label FROM cells_census_households
), counted AS (
    SELECT label, count(*) AS n_cells FROM cells
    WHERE label IS NOT NULL AND NOT contains(label, '{MARKER}')
    GROUP BY label
), flagged AS (
    SELECT label, n_cells,
           nfc_normalize(label) <> label AS not_nfc,
           contains(label, chr(160)) AS nbsp,
           contains(label, '  ') AS double_space,
           (starts_with(label, ' ') OR ends_with(label, ' ') OR starts_with(label, chr(160)) OR ends_with(label, chr(160))) AS edge_space,
           CAST(length(label) AS INTEGER) AS length
    FROM counted
)
SELECT * FROM flagged
WHERE not_nfc OR nbsp OR double_space OR edge_space OR length > 100
"""
