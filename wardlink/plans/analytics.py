"""Population analytics over the published tables: rollups, shares, ranks and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlink import rules
from wardlink.functions import names as N
from wardlink.operators.linkage import density
from wardlink.operators.reports import REPORT_KEY
from wardlink.plans import boundaries as B
from wardlink.plans import census as C
from wardlink.plans import releases as R
from wardlink.sources.tables import Tables


def _ward_population(t: Tables) -> DataFrame:
    return R.ward_population_table(C.normalized_wards(t.census_population), R._measured_wards(t))


def density_rank(ward_population: DataFrame, top: int = 10) -> DataFrame:
    """The `top` densest wards per province; ties share a rank, so more rows can pass.

    The filter on rank lets Spark keep only the top rows of each province in
    every partition before the shuffle, so a large province is not sorted whole.
    """
    rows = ward_population.filter(F.col("pop_density").isNotNull())
    w = Window.partitionBy("city").orderBy(F.col("pop_density").desc())
    ranked = rows.withColumn("density_rank", F.rank().over(w))
    return ranked.filter(F.col("density_rank") <= top).select(
        "city", F.col("density_rank").cast("int"), "ward_id", "district", "ward", "pop_density"
    )


def density_quantiles(ward_population: DataFrame, qs=(0.1, 0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ward density per province (rank error about n/accuracy)."""
    rows = ward_population.filter(F.col("pop_density").isNotNull())
    agg = rows.groupBy("city").agg(
        F.percentile_approx("pop_density", list(qs), accuracy).alias("_values"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))
    return agg.select("city", F.explode(pairs).alias("_p"), "n").select(
        "city", F.col("_p.q").alias("q"), F.col("_p.value").alias("value"), "n"
    )


def district_rollup(ward_population: DataFrame, ward_parents: DataFrame) -> DataFrame:
    """Ward population summed to boundary districts, with each district's area and density.

    `ward_parents` maps ward_id to dist_id. Published wards keep their base
    ids, so the base ward table (gid_3, gid_2) is that map, read with two
    columns instead of rebuilding the patched layer.
    """
    rows = ward_population.filter(F.col("ward_id").isNotNull())
    # Pre-aggregate per ward before meeting the parent table, so a ward that
    # collects a large share of census rows is one row in the join. Areas are
    # summed over distinct (ward_id, area) pairs: distinct areas within a ward.
    per_ward = rows.groupBy("ward_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("total").alias("total"),
        F.sum("urban").alias("urban"),
        F.sum("rural").alias("rural"),
        F.sum_distinct("area_sqm").alias("area_sqm"),
    )
    parent = ward_parents.select("ward_id", "dist_id").dropDuplicates(["ward_id"])
    out = per_ward.join(parent, "ward_id", "inner").groupBy("dist_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("total").alias("total"),
        F.sum("urban").alias("urban"),
        F.sum("rural").alias("rural"),
        F.sum("area_sqm").alias("area_sqm"),
    )
    return out.select("dist_id", "n_rows", "total", "urban", "rural", "area_sqm", density("total", "area_sqm").alias("pop_density"))


def population_rollup(normalized_wards: DataFrame) -> DataFrame:
    """Country, province and district totals from census ward leaf rows, in one aggregation."""
    agg = normalized_wards.rollup("city", "district").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("total").alias("total"),
        F.sum("urban").alias("urban"),
        F.sum("rural").alias("rural"),
    )
    level = F.when(F.col("_g") == 3, "country").when(F.col("_g") == 1, "province").otherwise("district")
    return agg.select(level.alias("level"), "city", "district", "n_rows", "total", "urban", "rural")


def urban_share(normalized_wards: DataFrame) -> DataFrame:
    """Urban share of each census district's population (blank figures count as 0)."""
    agg = normalized_wards.groupBy("city", "district").agg(
        F.coalesce(F.sum("urban"), F.lit(0)).alias("urban"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
    )
    share = F.when(F.col("total") != 0, F.col("urban").cast("double") / F.col("total"))
    return agg.select("city", "district", "urban", "total", share.alias("urban_share"))


def youth_share(youth_release: DataFrame, rollup: DataFrame) -> DataFrame:
    """Share of people aged 15-34 per boundary district: age report youth over ward population."""
    youth = youth_release.filter(F.col("dist_id").isNotNull()).groupBy("dist_id").agg(F.sum("total_15_34").alias("youth"))
    pop = rollup.select("dist_id", F.col("total").alias("population"))
    share = F.when(F.col("population") != 0, F.col("youth").cast("double") / F.col("population"))
    return youth.join(pop, "dist_id", "inner").select("dist_id", "youth", "population", share.alias("youth_share"))


def household_profile(census_households: DataFrame) -> DataFrame:
    """Households by size per province, urban and rural together (size 7 means seven or more)."""
    flat = C.flatten_households(census_households)
    city = C.normalize_levels(flat.select(*REPORT_KEY, "city", *C.URBAN_SIZES, *C.RURAL_SIZES), ["city"], [*C.URBAN_SIZES, *C.RURAL_SIZES])
    sizes = [
        F.sum(F.coalesce(F.col(f"u_size{k}"), F.lit(0)) + F.coalesce(F.col(f"r_size{k}"), F.lit(0))).alias(f"hh_{k}")
        for k in range(1, 8)
    ]
    agg = city.groupBy("city").agg(*sizes)
    households = sum((F.col(f"hh_{k}") for k in range(1, 8)), F.lit(0).cast("bigint"))
    return agg.select("city", *[F.col(f"hh_{k}").cast("bigint") for k in range(1, 8)], households.cast("bigint").alias("households"))


def household_density_table(household_release: DataFrame) -> DataFrame:
    """Households per km² for each published household row."""
    households = sum((F.coalesce(F.col(c), F.lit(0)) for c in C.HOUSEHOLD_CLASSES), F.lit(0).cast("bigint"))
    rows = household_release.select("ward_id", "city", "district", "ward", households.alias("households"), "area_sqm")
    return rows.withColumn("hh_density", density("households", "area_sqm"))


def persons_per_household_table(census_population: DataFrame, census_households: DataFrame) -> DataFrame:
    """Average persons per household per census ward, population and household reports joined on names."""
    key = list(R.WARD_LABELS)
    pop = C.normalized_wards(census_population)
    hh = C.normalize_levels(C.flatten_households(census_households), ["city", "district", "ward"], ["total"])

    def per_key(df: DataFrame, name: str) -> DataFrame:
        complete = F.lit(True)
        for c in key:
            complete = complete & F.col(c).isNotNull()
        return df.filter(complete).groupBy(*key).agg(F.sum("total").alias(name))

    joined = per_key(pop, "population").join(per_key(hh, "households"), key, "inner")
    ratio = F.when(F.col("households") != 0, F.col("population").cast("double") / F.col("households"))
    return joined.select(*key, "population", "households", ratio.alias("persons_per_household"))


def age_vs_wards(census_ages: DataFrame, census_population: DataFrame) -> DataFrame:
    """District totals of the age report against the sums of their wards in the population report."""
    ages = (
        C.normalized_districts(census_ages)
        .groupBy("city", "district")
        .agg(F.sum("total").alias("age_total"))
        .withColumn("_age_side", F.lit(True))
    )
    wards = C.normalized_wards(census_population).groupBy("city", "district").agg(F.sum("total").alias("ward_total"))
    a, w = ages.alias("a"), wards.alias("w")
    joined = a.join(w, (F.col("a.city") == F.col("w.city")) & (F.col("a.district") == F.col("w.district")), "full_outer")
    from_age = F.coalesce(F.col("a._age_side"), F.lit(False))
    city = F.when(from_age, F.col("a.city")).otherwise(F.col("w.city"))
    district = F.when(from_age, F.col("a.district")).otherwise(F.col("w.district"))
    return joined.select(
        city.alias("city"),
        district.alias("district"),
        F.col("a.age_total").alias("age_total"),
        F.col("w.ward_total").alias("ward_total"),
        (F.col("a.age_total") - F.col("w.ward_total")).alias("diff"),
    )


def replacement_population(city_wards: DataFrame, base_wards: DataFrame, base_districts: DataFrame, ward_population: DataFrame) -> DataFrame:
    """The replacement layer's 2019 population attribute against the linked census population."""
    region, _ = B.split_region(B.ward_hierarchy(B.clean_wards(base_wards).drop("geometry"), B.clean_districts(base_districts).drop("geometry")))
    records = city_wards.select(
        F.col("com_id").alias("source_id"),
        N.english_label_key("com_name", rules.REPLACEMENT_WARD_WORD).alias("ward_en"),
        N.english_label_key("dist_name", rules.REPLACEMENT_DISTRICT_WORD).alias("dist_en"),
        "pop_2019",
    )
    pairs = records.join(region.select("ward_id", "dist_en", "ward_en"), ["dist_en", "ward_en"], "inner")
    census = ward_population.filter(F.col("ward_id").isNotNull()).groupBy("ward_id").agg(F.sum("total").alias("census_total"))
    out = pairs.join(census, "ward_id", "left")
    return out.select(
        "source_id", "ward_id", "pop_2019", "census_total", (F.col("census_total") - F.col("pop_2019")).alias("diff")
    )


# Jobs of (spark, tables_dir) -------------------------------------------------


def ward_density_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten densest published wards of each province."""
    return density_rank(_ward_population(Tables(spark, tables_dir)))


def density_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of ward density per province."""
    return density_quantiles(_ward_population(Tables(spark, tables_dir)))


def _ward_parents(t: Tables) -> DataFrame:
    return t.base_wards.select(F.col("gid_3").alias("ward_id"), F.col("gid_2").alias("dist_id"))


def district_population_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published ward population summed to boundary districts, with density."""
    t = Tables(spark, tables_dir)
    return district_rollup(_ward_population(t), _ward_parents(t))


def province_population_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country, province and district totals rebuilt from census ward leaf rows."""
    return population_rollup(C.normalized_wards(Tables(spark, tables_dir).census_population))


def urban_share_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Urban share of each census district's population."""
    return urban_share(C.normalized_wards(Tables(spark, tables_dir).census_population))


def youth_share_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of people aged 15-34 in each boundary district."""
    t = Tables(spark, tables_dir)
    youth = R.youth_table(C.youth_rows(t.census_ages), R._measured_districts(t))
    return youth_share(youth, district_rollup(_ward_population(t), _ward_parents(t)))


def household_profile_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households by size per province, urban and rural together."""
    return household_profile(Tables(spark, tables_dir).census_households)


def household_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households per km² for each published household row."""
    t = Tables(spark, tables_dir)
    return household_density_table(R.household_table(C.household_rows(t.census_households), R._measured_wards(t)))


def persons_per_household(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average persons per household for each census ward."""
    t = Tables(spark, tables_dir)
    return persons_per_household_table(t.census_population, t.census_households)


def age_vs_ward_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District totals of the age report against their wards' population."""
    t = Tables(spark, tables_dir)
    return age_vs_wards(t.census_ages, t.census_population)


def replacement_population_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replacement layer 2019 population against the census population of the same ward."""
    t = Tables(spark, tables_dir)
    return replacement_population(t.city_wards, t.base_wards, t.base_districts, _ward_population(t))
