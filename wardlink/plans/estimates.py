"""Figures that the census leaves out: blanks that other figures determine, and young people by ward."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.reports import REPORT_KEY, sum_bands
from wardlink.plans import census as C
from wardlink.plans import releases as R
from wardlink.session import new_scratch_path
from wardlink.sources.tables import Tables, table_path

#: Each report's urban and rural totals with the bands that make them up.
REPORT_BANDS = {
    "population": {"urban": [], "rural": []},
    "ages": {"urban_total": C.URBAN_AGES, "rural_total": C.RURAL_AGES},
    "households": {"urban_total": C.URBAN_SIZES, "rural_total": C.RURAL_SIZES},
}


def recover_figures(rows: DataFrame, bands: dict[str, list[str]]) -> DataFrame:
    """Fill blank figures that others of the same row determine; `recovered` lists them as (measure, value).

    First a blank urban or rural total becomes the sum of its bands, then one blank among
    the three totals follows from the other two, then one blank band from its total and the
    other bands. Figures given never change, and a figure below 0 is not filled in. Copies
    of a row count once.
    """
    urban, rural = bands
    measures = ["total", urban, rural, *bands[urban], *bands[rural]]
    possible = lambda value: F.when(value >= 0, value)
    fill = lambda name, value: F.coalesce(name, possible(value))
    out = rows.dropDuplicates(list(REPORT_KEY)).withColumn("given", F.struct(*measures))
    # A sum with a blank part is blank, so a figure is only filled when all others are there.
    out = out.withColumns({total: fill(total, reduce(add, map(F.col, parts))) for total, parts in bands.items() if parts})
    out = out.withColumns({
        "total": fill("total", F.col(urban) + F.col(rural)),
        urban: fill(urban, F.col("total") - F.col(rural)),
        rural: fill(rural, F.col("total") - F.col(urban)),
    })

    for total, parts in bands.items():
        if parts:
            others = F.aggregate(F.array(*parts), F.lit(0).cast("bigint"), lambda known, value: known + F.coalesce(value, F.lit(0)))
            blanks = F.size(F.filter(F.array(*parts), lambda value: value.isNull()))
            out = out.withColumn("left_over", F.when(blanks == 1, F.col(total) - others))
            out = out.withColumns({name: fill(name, F.col("left_over")) for name in parts}).drop("left_over")
    filled = F.array(*[F.struct(F.lit(c).alias("measure"), F.when(F.col(f"given.{c}").isNull(), F.col(c)).alias("value")) for c in measures])
    return out.withColumn("recovered", F.filter(filled, lambda f: f["value"].isNotNull())).drop("given")


def youth_rates(census_ages: DataFrame) -> DataFrame:
    """Share of people aged 15 to 34 among the urban and the rural people of each census district."""
    young = [C.AGE_BANDS.index(band) for band in ("15", "20", "25", "30")]
    sums = {}
    for name, ages in (("urban", C.URBAN_AGES), ("rural", C.RURAL_AGES)):
        sums |= {f"{name}_young": sum_bands([ages[k] for k in young]), f"{name}_all": sum_bands(ages)}
    rows = C.flatten_ages(census_ages).select(*REPORT_KEY, "city", "district", *[value.alias(name) for name, value in sums.items()])
    labelled = C.normalize_levels(rows, ["city", "district"], list(sums))
    rate = lambda name: F.try_divide(F.sum(f"{name}_young"), F.sum(f"{name}_all")).alias(f"{name}_rate")
    return labelled.groupBy("city", "district", "dist_title").agg(rate("urban"), rate("rural"))


def ward_youth(population: DataFrame, rates: DataFrame) -> DataFrame:
    """Ward population rows with an estimate of the people aged 15 to 34 and their density.

    Urban and rural people count at their district's rates. The estimate is null where a
    count is null or people have no rate; nobody needs none.
    """
    young = lambda name: F.when(F.col(name) == 0, F.lit(0.0)).otherwise(F.col(name) * F.col(f"{name}_rate"))
    rows = population.join(rates, ["city", "district", "dist_title"], "left").withColumn("youth", young("urban") + young("rural"))
    rows = rows.withColumn("youth_density", F.try_divide("youth", "area_sqm") * 1e6)
    return rows.select("ward_id", *R.WARD_LABELS, "area_sqm", "total", "urban", "rural", "youth", "youth_density")


# Jobs of (spark, tables_dir) -------------------------------------------------


def recover_blank_figures(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the three census reports with recovered figures in place, and return these figures.

    They are written to `path`, by default a new folder under the shared one, as tables of
    the same names, so that every job can read them instead of the given ones.
    """
    t, path, found = Tables(spark, tables_dir), path or new_scratch_path(spark, "recovered-reports"), []
    for report, bands in REPORT_BANDS.items():
        target = table_path(path, f"census_{report}")
        recover_figures(getattr(t, f"census_{report}"), bands).write.parquet(target)
        found.append(spark.read.parquet(target).select(F.lit(report).alias("report"), *REPORT_KEY, F.inline("recovered")))
    return reduce(DataFrame.unionByName, found)


def ward_youth_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated people aged 15 to 34 in each row of the published ward population table."""
    return ward_youth(R.ward_population_release(spark, tables_dir), youth_rates(Tables(spark, tables_dir).census_ages))
