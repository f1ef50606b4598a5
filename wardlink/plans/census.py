"""Census reports: flatten the pivot workbooks' rows and normalise their place labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink import rules
from wardlink.functions import names as N
from wardlink.operators.ids import dense_ids
from wardlink.operators.reports import REPORT_KEY, flatten_report, sum_bands
from wardlink.session import shared_dir
from wardlink.sources import workbook
from wardlink.sources.tables import Tables

AGE_BANDS = [f"{b:02d}" for b in range(0, 90, 5)]
URBAN_AGES = [f"u_age{b}" for b in AGE_BANDS]
RURAL_AGES = [f"r_age{b}" for b in AGE_BANDS]
URBAN_SIZES = [f"u_size{k}" for k in range(1, 8)]
RURAL_SIZES = [f"r_size{k}" for k in range(1, 8)]

# Level label column -> prefix of its title and key columns.
LEVEL_PREFIX = {"city": "city", "district": "dist", "ward": "ward"}


def flatten_population(census_population: DataFrame) -> DataFrame:
    """Ward population report rows to leaf rows (province and district tested for subtotals)."""
    flat = flatten_report(census_population, label_cols=("province", "district"), test_cols=("province", "district"))
    return flat.select(*REPORT_KEY, F.col("province").alias("city"), "district", "ward", "total", "urban", "rural")


def flatten_ages(census_ages: DataFrame) -> DataFrame:
    """District age-band report rows to leaf rows (only province tested for subtotals)."""
    flat = flatten_report(census_ages, label_cols=("province", "district"), test_cols=("province",))
    measures = ["total", "urban_total", *URBAN_AGES, "rural_total", *RURAL_AGES]
    return flat.select(*REPORT_KEY, F.col("province").alias("city"), "district", *measures)


def flatten_households(census_households: DataFrame) -> DataFrame:
    """Ward household-size report rows to leaf rows (province and district tested)."""
    flat = flatten_report(census_households, label_cols=("province", "district"), test_cols=("province", "district"))
    measures = ["total", "urban_total", *URBAN_SIZES, "rural_total", *RURAL_SIZES]
    return flat.select(*REPORT_KEY, F.col("province").alias("city"), "district", "ward", *measures)


def census_facts(reports: dict[str, DataFrame]) -> DataFrame:
    """One table of all figures: a row per leaf row, residence (all, urban or rural) and band (all, or an age or size class).

    `reports` has the rows of the population, ages and households workbooks; null
    figures are left out.
    """
    flatten = {"population": flatten_population, "ages": flatten_ages, "households": flatten_households}
    residences, out = {"u": "urban", "r": "rural"}, None
    for report, rows in reports.items():
        flat = flatten[report](rows)
        figures = []
        for name in flat.columns[flat.columns.index("total"):]:
            first, _, last = name.partition("_")
            residence, band = ("all", "all") if name == "total" else (first, "all") if first in residences.values() else (residences[first], last)
            figures.append(F.struct(F.lit(residence).alias("residence"), F.lit(band).alias("band"), F.col(name).alias("value")))
        ward = F.col("ward") if "ward" in flat.columns else F.lit(None).cast("string").alias("ward")
        facts = flat.select(F.lit(report).alias("report"), *REPORT_KEY, "city", "district", ward, F.inline(F.array(*figures))).where("value is not null")
        out = facts if out is None else out.unionByName(facts)
    return out


def census_facts_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """All figures of the census workbooks in a folder, whatever their report and the order of their columns."""
    return census_facts(workbook.read_mixed_workbooks(spark, folder))


def fix_labels(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Known census label misspellings: substring fixes of province and (if present) ward labels."""
    out = df.withColumn("city", N.replace_substrings("city", rules.CITY_LABEL_FIXES))
    if "ward" in levels:
        out = out.withColumn("ward", N.replace_substrings("ward", rules.WARD_LABEL_FIXES))
    return out


def normalize_levels(df: DataFrame, levels: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Split each level's label into name and canonical title, with ASCII keys.

    Per level: spaces removed; name = title prefix stripped, then leading zeros
    of an all-digit name dropped; title = canonical form of the label's prefix;
    keys = ASCII forms of name and title. Label fixes are applied first.
    """
    fixed = fix_labels(df, levels)
    spaced = fixed.select(*REPORT_KEY, *[N.remove_spaces(lv).alias(lv) for lv in levels], *measures)
    split = spaced.select(
        *REPORT_KEY,
        *[N.canonical_number(N.strip_title(lv)).alias(lv) for lv in levels],
        *[N.canonical_title(lv).alias(f"{LEVEL_PREFIX[lv]}_title") for lv in levels],
        *measures,
    )
    titles = [f"{LEVEL_PREFIX[lv]}_title" for lv in levels]
    return split.select(
        *REPORT_KEY,
        *levels,
        *titles,
        *[N.ascii_key(lv).alias(f"{LEVEL_PREFIX[lv]}_en") for lv in levels],
        *[N.ascii_key(t).alias(f"{t}_en") for t in titles],
        *measures,
    )


def normalized_wards(census_population: DataFrame) -> DataFrame:
    """Flattened ward population rows with normalised names, titles and keys at three levels."""
    return normalize_levels(flatten_population(census_population), ["city", "district", "ward"], ["total", "urban", "rural"])


def normalized_districts(census_ages: DataFrame) -> DataFrame:
    """Flattened age report rows with normalised district names, titles and keys."""
    return normalize_levels(flatten_ages(census_ages), ["city", "district"], ["total", "urban_total", "rural_total"])


def youth_rows(census_ages: DataFrame) -> DataFrame:
    """Age report leaf rows with the population aged 15-34, urban, rural and total, normalised."""
    flat = flatten_ages(census_ages)
    young = ["15", "20", "25", "30"]
    banded = flat.select(
        *REPORT_KEY,
        "city",
        "district",
        sum_bands([f"u_age{b}" for b in young]).alias("urban_15_34"),
        sum_bands([f"r_age{b}" for b in young]).alias("rural_15_34"),
    ).withColumn("total_15_34", F.col("urban_15_34") + F.col("rural_15_34"))
    return normalize_levels(banded, ["city", "district"], ["urban_15_34", "rural_15_34", "total_15_34"])


HOUSEHOLD_CLASSES = ["urban_1", "urban_2", "urban_3", "urban_4", "urban_5", "rural_1_2", "rural_3", "rural_4", "rural_5"]


def household_rows(census_households: DataFrame) -> DataFrame:
    """Household report leaf rows with households by size class, normalised.

    Urban sizes 1-4 are kept as reported and 5+ summed; rural sizes 1-2 and
    5+ are summed and 3, 4 kept. In sums a null counts as 0.
    """
    flat = flatten_households(census_households)
    classes = flat.select(
        *REPORT_KEY,
        "city",
        "district",
        "ward",
        F.col("u_size1").alias("urban_1"),
        F.col("u_size2").alias("urban_2"),
        F.col("u_size3").alias("urban_3"),
        F.col("u_size4").alias("urban_4"),
        sum_bands(["u_size5", "u_size6", "u_size7"]).alias("urban_5"),
        sum_bands(["r_size1", "r_size2"]).alias("rural_1_2"),
        F.col("r_size3").alias("rural_3"),
        F.col("r_size4").alias("rural_4"),
        sum_bands(["r_size5", "r_size6", "r_size7"]).alias("rural_5"),
    )
    return normalize_levels(classes, ["city", "district", "ward"], HOUSEHOLD_CLASSES)


def group_ids(flat_population: DataFrame) -> DataFrame:
    """Dense district and ward numbers (0..n-1 in sorted key order) over fixed census labels.

    Both numbers are derived from one stored table of the distinct labels, which
    is then joined to the rows once.
    """
    labels = ["city", "district", "ward"]
    fixed = fix_labels(flat_population, labels).select(*REPORT_KEY, *labels)
    shared_dir(fixed.sparkSession)
    places = fixed.select(*labels).distinct().checkpoint()
    numbered = dense_ids(dense_ids(places, labels[:2], "dist_id_pop"), labels, "ward_id_pop")
    numbered = numbered.withColumnsRenamed({c: f"of_{c}" for c in labels})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in labels])
    return fixed.join(numbered, same).select(*REPORT_KEY, *labels, "dist_id_pop", "ward_id_pop")


# Jobs of (spark, tables_dir) -------------------------------------------------


def flatten_population_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf rows of the ward population workbooks."""
    return flatten_population(Tables(spark, tables_dir).census_population)


def flatten_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf rows of the district age-band workbooks."""
    return flatten_ages(Tables(spark, tables_dir).census_ages)


def flatten_household_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf rows of the ward household-size workbooks."""
    return flatten_households(Tables(spark, tables_dir).census_households)


def normalize_census_wards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census ward rows with names, canonical titles and ASCII keys at three levels."""
    return normalized_wards(Tables(spark, tables_dir).census_population)


def normalize_census_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census district rows of the age report with names, titles and ASCII keys."""
    return normalized_districts(Tables(spark, tables_dir).census_ages)


def census_group_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense census district and ward numbers in sorted key order."""
    return group_ids(flatten_population(Tables(spark, tables_dir).census_population))


# Reference SQL (DuckDB) for the flattened reports, used to test the jobs above. --------------


def _flatten_sql(table: str, tested: list[str], columns: list[str]) -> str:
    drop = " OR ".join(f"coalesce(contains({c}, '{rules.SUBTOTAL_MARKER}'), false)" for c in tested)
    return f"""
WITH one_row AS (
    SELECT DISTINCT ON (source_file, sheet, row_no) * FROM {table}
), filled AS (
    SELECT * REPLACE (
        last_value(province IGNORE NULLS) OVER sheet_rows AS province,
        last_value(district IGNORE NULLS) OVER sheet_rows AS district)
    FROM one_row
    WINDOW sheet_rows AS (PARTITION BY source_file, sheet ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT source_file, sheet, row_no, province AS city, {", ".join(columns)}
FROM filled
WHERE NOT ({drop})
"""


FLATTEN_POPULATION_SQL = _flatten_sql("census_population", ["province", "district"], ["district", "ward", "total", "urban", "rural"])
FLATTEN_AGES_SQL = _flatten_sql("census_ages", ["province"], ["district", "total", "urban_total", *URBAN_AGES, "rural_total", *RURAL_AGES])
FLATTEN_HOUSEHOLDS_SQL = _flatten_sql(
    "census_households", ["province", "district"], ["district", "ward", "total", "urban_total", *URBAN_SIZES, "rural_total", *RURAL_SIZES]
)
