"""Retail stores set against the published ward population: customers within reach, and density by district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.functions import geometry as G
from wardlink.operators.reach import share_people
from wardlink.operators.spatial import locate_first
from wardlink.plans import boundaries as B
from wardlink.plans.maps import published_figures
from wardlink.sources.tables import Tables


def ward_points(boundaries: DataFrame) -> DataFrame:
    """The area centroid (lon, lat) of all polygons of each ward_id; wards without an area have none."""
    parts = boundaries.select("ward_id", G.centroid("geometry").alias("c"), G.planar_area("geometry").alias("area")).where("c.x is not null")
    middle = lambda axis: F.try_divide(F.sum(F.col(f"c.{axis}") * F.col("area")), F.sum("area"))
    return parts.groupBy("ward_id").agg(middle("x").alias("lon"), middle("y").alias("lat"))


def store_customer_base(stores: DataFrame, tables_dir: str, reach_km: float = 5.0) -> DataFrame:
    """Each store (lon, lat and any other columns) with the wards within reach, their people and the store's share of them.

    A ward's people count at its centroid and are shared evenly by all stores that reach it.
    """
    t = Tables(stores.sparkSession, tables_dir)
    people = published_figures(t).where("total is not null").select("ward_id", F.col("total").alias("people"))
    homes = ward_points(B.ward_boundaries(t.base_wards, t.base_districts, t.city_wards)).join(people, "ward_id")
    return share_people(stores, homes.withColumnRenamed("ward_id", "home"), reach_km).withColumnRenamed("n_homes", "n_wards")


def store_density_by_district(stores: DataFrame, tables_dir: str) -> DataFrame:
    """Stores and people per square kilometre in each published district, and people per store.

    A store counts in the district of the first ward that holds its lon and lat, and nowhere
    outside all wards. Districts without stores are listed too.
    """
    t = Tables(stores.sparkSession, tables_dir)
    boundaries = B.ward_boundaries(t.base_wards, t.base_districts, t.city_wards)
    spots = stores.groupBy("lon", "lat").agg(F.count("*").alias("n"))
    placed = locate_first(spots, boundaries, "ward_id", "n_wards").groupBy("ward_id").agg(F.sum("n").alias("n"))
    wards = boundaries.select("ward_id", "dist_id", "city", "district").distinct().join(published_figures(t), "ward_id", "left").join(placed, "ward_id", "left")
    districts = wards.groupBy("dist_id", "city", "district").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_stores"), F.sum("total").alias("people"), F.sum("area_sqm").alias("area_sqm")
    )
    per = lambda count, size: F.try_divide(F.col(count).cast("double"), F.col(size).cast("double"))
    return districts.withColumns({
        "store_density": per("n_stores", "area_sqm") * 1e6,
        "pop_density": per("people", "area_sqm") * 1e6,
        "people_per_store": per("people", "n_stores"),
    })
