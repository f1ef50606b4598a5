"""Census rows linked to boundaries: matches, published census tables and linkage diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.linkage import DISTRICT_TIERS, WARD_TIERS, Tiers, density, link_best_tier, link_first_non_null
from wardlink.operators.reports import REPORT_KEY
from wardlink.plans import boundaries as B
from wardlink.plans import census as C
from wardlink.session import store
from wardlink.sources.tables import Tables

WARD_LABELS = ["city", "district", "ward", "city_title", "dist_title", "ward_title"]
DISTRICT_LABELS = ["city", "district", "city_title", "dist_title"]

#: Match key of the label that marks a subtotal row.
SUBTOTAL_KEY = "tongso"

WARD_POPULATION_COLUMNS = ["ward_id", *WARD_LABELS, "area_sqm", "total", "urban", "rural", "pop_density"]
YOUTH_COLUMNS = ["dist_id", *DISTRICT_LABELS, "area_sqm", "urban_15_34", "rural_15_34", "total_15_34", "dense_15_34"]
HOUSEHOLD_COLUMNS = ["ward_id", *WARD_LABELS, "area_sqm", *C.HOUSEHOLD_CLASSES]


def match_wards(normalized: DataFrame, measured_wards: DataFrame) -> DataFrame:
    """Census ward rows with every ward boundary candidate at their best tier."""
    return link_best_tier(normalized, measured_wards, WARD_TIERS, REPORT_KEY, "ward_id")


def match_districts(normalized: DataFrame, measured_districts: DataFrame) -> DataFrame:
    """Census district rows with every district boundary candidate at their best tier."""
    return link_best_tier(normalized, measured_districts, DISTRICT_TIERS, REPORT_KEY, "dist_id")


def ward_population_table(normalized: DataFrame, measured_wards: DataFrame) -> DataFrame:
    """Ward population with boundary id, area and density; identical rows once."""
    linked = link_first_non_null(normalized, measured_wards, WARD_TIERS, REPORT_KEY, "ward_id")
    rows = linked.select("ward_id", *WARD_LABELS, "area_sqm", "total", "urban", "rural").distinct()
    return rows.withColumn("pop_density", density("total", "area_sqm"))


def youth_table(youth: DataFrame, measured_districts: DataFrame) -> DataFrame:
    """Population aged 15-34 per district with boundary id, area and density; identical rows once."""
    linked = link_first_non_null(youth, measured_districts, DISTRICT_TIERS, REPORT_KEY, "dist_id")
    rows = linked.select("dist_id", *DISTRICT_LABELS, "area_sqm", "urban_15_34", "rural_15_34", "total_15_34").distinct()
    return rows.withColumn("dense_15_34", density("total_15_34", "area_sqm"))


def household_table(households: DataFrame, measured_wards: DataFrame) -> DataFrame:
    """Households by size class per ward with boundary id and area; identical rows once."""
    linked = link_first_non_null(households, measured_wards, WARD_TIERS, REPORT_KEY, "ward_id")
    return linked.select(*HOUSEHOLD_COLUMNS).distinct()


def _measured_wards(t: Tables) -> DataFrame:
    return B.measured_ward_boundaries(t.base_wards, t.base_districts, t.city_wards)


def _measured_districts(t: Tables) -> DataFrame:
    return B.measured_district_boundaries(t.base_districts, t.city_districts)


# Jobs of (spark, tables_dir) -------------------------------------------------


def match_census_wards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census ward rows linked to ward boundaries at their best tier, ties and misses kept."""
    t = Tables(spark, tables_dir)
    m = match_wards(C.normalized_wards(t.census_population), _measured_wards(t))
    return m.select(*REPORT_KEY, "city", "district", "ward", "ward_id", "area_sqm", "match_tier", "match_count")


def ward_population_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward population linked at each row's best tier, with match_tier and match_count kept.

    Unlike the published table, ties are visible (match_count > 1) and each
    link says how strict it was, so a user can keep only tier-1 links or
    split a tied row's population instead of counting it twice.
    """
    t = Tables(spark, tables_dir)
    m = match_wards(C.normalized_wards(t.census_population), _measured_wards(t))
    return m.select(
        *REPORT_KEY, "ward_id", *WARD_LABELS, "area_sqm", "total", "urban", "rural",
        density("total", "area_sqm").alias("pop_density"), "match_tier", "match_count",
    )


def youth_population_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District youth rows linked at each row's best tier, with match_tier and match_count kept."""
    t = Tables(spark, tables_dir)
    m = match_districts(C.youth_rows(t.census_ages), _measured_districts(t))
    return m.select(
        *REPORT_KEY, "dist_id", *DISTRICT_LABELS, "area_sqm", "urban_15_34", "rural_15_34", "total_15_34",
        density("total_15_34", "area_sqm").alias("dense_15_34"), "match_tier", "match_count",
    )


def household_sizes_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward household rows linked at each row's best tier, with match_tier and match_count kept."""
    t = Tables(spark, tables_dir)
    m = match_wards(C.household_rows(t.census_households), _measured_wards(t))
    return m.select(*REPORT_KEY, "ward_id", *WARD_LABELS, "area_sqm", *C.HOUSEHOLD_CLASSES, "match_tier", "match_count")


def match_census_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census district rows linked to district boundaries at their best tier, ties and misses kept."""
    t = Tables(spark, tables_dir)
    m = match_districts(C.normalized_districts(t.census_ages), _measured_districts(t))
    return m.select(*REPORT_KEY, "city", "district", "dist_id", "area_sqm", "match_tier", "match_count")


def reference_tier_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census ward rows linked with id and area each from the first tier that has one."""
    t = Tables(spark, tables_dir)
    linked = link_first_non_null(C.normalized_wards(t.census_population), _measured_wards(t), WARD_TIERS, REPORT_KEY, "ward_id")
    return linked.select("ward_id", *WARD_LABELS, "area_sqm", "total", "urban", "rural").distinct()


def ward_population_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published ward population table: boundary id, labels, area, population and density."""
    t = Tables(spark, tables_dir)
    return ward_population_table(C.normalized_wards(t.census_population), _measured_wards(t)).select(*WARD_POPULATION_COLUMNS)


def district_youth_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published district youth table: population aged 15-34 and its density."""
    t = Tables(spark, tables_dir)
    return youth_table(C.youth_rows(t.census_ages), _measured_districts(t)).select(*YOUTH_COLUMNS)


def ward_household_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published ward household table: households by size class, urban and rural."""
    t = Tables(spark, tables_dir)
    return household_table(C.household_rows(t.census_households), _measured_wards(t))


def unmatched_census_wards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census ward rows that no ward boundary matches at any tier, with the keys that failed."""
    t = Tables(spark, tables_dir)
    m = match_wards(C.normalized_wards(t.census_population), _measured_wards(t))
    return m.filter(F.col("match_count") == 0).select(
        *REPORT_KEY, "city", "district", "ward", "ward_title", "city_en", "dist_en", "ward_en"
    )


def unmatched_census_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census district rows of the age report that no district boundary matches."""
    t = Tables(spark, tables_dir)
    m = match_districts(C.normalized_districts(t.census_ages), _measured_districts(t))
    return m.filter(F.col("match_count") == 0).select(*REPORT_KEY, "city", "district", "dist_title", "city_en", "dist_en")


def wards_without_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published ward boundaries that no census row takes as a candidate."""
    t = Tables(spark, tables_dir)
    measured = store(_measured_wards(t), "measured-wards")
    return free_boundaries(measured, match_wards(C.normalized_wards(t.census_population), measured)).select("ward_id", "city", "district", "ward")


def free_boundaries(measured_wards: DataFrame, matches: DataFrame) -> DataFrame:
    """Ward boundaries, one row per ward_id, that no row of `matches` takes as a candidate."""
    taken = matches.filter(F.col("ward_id").isNotNull()).select("ward_id").distinct()
    return measured_wards.join(taken, "ward_id", "left_anti").dropDuplicates(["ward_id"])


def census_link_suggestions(measured_wards: DataFrame, matches: DataFrame) -> DataFrame:
    """The likeliest free boundaries for each census ward without a match.

    A boundary that no census row takes is a candidate if it lies in the same
    province and has the same district or ward key; null equals nothing. Two joins on
    equal keys find the candidates, so a province's wards are never all compared.
    Those with the least edit distance over both keys are kept, ties included; a
    census ward without a candidate keeps a row of nulls. n_rows and people tell how
    much of the census hangs on the link.
    """
    names = ["city_en", "dist_en", "ward_en"]
    unmatched = matches.filter(F.col("match_count") == 0).dropna(subset=names).filter(F.col("ward_en") != SUBTOTAL_KEY)
    keys = store(unmatched.groupBy(*names).agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("total"), F.lit(0)).alias("people")), "unmatched-wards")
    free = free_boundaries(measured_wards, matches).select("ward_id", "city_en", F.col("dist_en").alias("new_dist_en"), F.col("ward_en").alias("new_ward_en"))
    free = store(free, "free-wards")
    candidates = keys.join(free.withColumn("dist_en", F.col("new_dist_en")), ["city_en", "dist_en"]).select(*names, "ward_id", "new_dist_en", "new_ward_en")
    renamed = keys.join(free.withColumn("ward_en", F.col("new_ward_en")), ["city_en", "ward_en"]).select(*names, "ward_id", "new_dist_en", "new_ward_en")
    apart = lambda name: F.levenshtein(F.col(name), F.coalesce(f"new_{name}", F.lit("")))
    pairs = candidates.union(renamed).distinct().withColumn("distance", (apart("dist_en") + apart("ward_en")).cast("bigint"))
    least = pairs.groupBy(*names).agg(F.min("distance").alias("distance"))
    best = pairs.join(least, [*names, "distance"])
    return keys.join(best, names, "left").select(*names, "ward_id", "new_dist_en", "new_ward_en", "distance", "n_rows", "people")


def suggest_census_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Propose boundaries for misspelt, renamed and moved wards of the population report."""
    t = Tables(spark, tables_dir)
    measured = store(_measured_wards(t), "measured-wards")
    matches = store(match_wards(C.normalized_wards(t.census_population), measured), "ward-matches")
    return census_link_suggestions(measured, matches)


def ward_population_by_version(census: DataFrame, base_wards: DataFrame, base_districts: DataFrame, layers: dict[str, DataFrame | None]) -> DataFrame:
    """The ward population table against several versions of the boundaries at once.

    `layers` names each version and gives the replacement layer that it patches the
    region with, or None for the boundaries before any patch. The column `boundaries`
    holds the version's name. The census is prepared and linked once for all, and only
    the region's polygons are measured anew for each version.
    """
    versions = store(B.measured_ward_versions(base_wards, base_districts, layers), "measured-versions")
    names = F.explode(F.array(*map(F.lit, layers))).alias("boundaries")
    tiers = Tiers(tuple(("boundaries", *level) for level in WARD_TIERS.levels))
    linked = link_first_non_null(C.normalized_wards(census).select("*", names), versions, tiers, ["boundaries", *REPORT_KEY], "ward_id")
    rows = linked.select("boundaries", "ward_id", *WARD_LABELS, "area_sqm", "total", "urban", "rural").distinct()
    return rows.withColumn("pop_density", density("total", "area_sqm")).select("boundaries", *WARD_POPULATION_COLUMNS)


def ward_population_by_boundary_version(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """Ward population against an earlier edition of the city's wards (0: before any patch) and against today's."""
    t = Tables(spark, tables_dir)
    earlier = t.city_ward_editions.filter(F.col("edition") == version) if version else None
    return ward_population_by_version(t.census_population, t.base_wards, t.base_districts, {"earlier": earlier, "current": t.city_wards})


def tied_ward_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census ward rows whose best tier has several candidates, with the candidate ids."""
    t = Tables(spark, tables_dir)
    m = match_wards(C.normalized_wards(t.census_population), _measured_wards(t))
    tied = m.filter(F.col("match_count") >= 2)
    return tied.groupBy(*REPORT_KEY, "city", "district", "ward", "match_tier", "match_count").agg(
        F.array_sort(F.collect_set("ward_id")).alias("ward_ids")
    )


def shared_boundary_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ward boundaries that two or more census rows take as candidate (population counted twice)."""
    t = Tables(spark, tables_dir)
    normalized = C.normalized_wards(t.census_population)
    m = match_wards(normalized, _measured_wards(t)).filter(F.col("ward_id").isNotNull())
    labels = F.struct(*[F.col(c) for c in WARD_LABELS])
    per_row = m.select("ward_id", *REPORT_KEY, labels.alias("_labels")).dropDuplicates(["ward_id", *REPORT_KEY])
    agg = per_row.groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.to_json("_labels")).alias("n_labels"),
    )
    return agg.filter(F.col("n_rows") >= 2)


def match_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census ward rows per province by the tier at which they matched (null = unmatched)."""
    t = Tables(spark, tables_dir)
    m = match_wards(C.normalized_wards(t.census_population), _measured_wards(t))
    per_row = m.dropDuplicates(list(REPORT_KEY)).select("city", "match_tier", "match_count")
    return per_row.groupBy("city", "match_tier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("match_count") > 1, 1).otherwise(0)).cast("bigint").alias("n_tied"),
    )
