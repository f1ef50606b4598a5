"""Which people live within reach of which places, on the globe."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.session import store

EARTH_KM = 6371.0088


def on_sphere(lon: str, lat: str) -> dict[str, Column]:
    """Columns x, y, z in kilometres from the centre of the Earth."""
    lam, phi = F.radians(lon), F.radians(lat)
    return {"x": EARTH_KM * F.cos(phi) * F.cos(lam), "y": EARTH_KM * F.cos(phi) * F.sin(lam), "z": EARTH_KM * F.sin(phi)}


def share_people(places: DataFrame, homes: DataFrame, reach_km: float) -> DataFrame:
    """Add to each place the homes within `reach_km` (n_homes), their people, and its share of them.

    `places` has lon and lat; `homes` has home (a unique id), lon, lat and people. A home's
    people are divided evenly among all places that reach it, so the shares add up to all
    people within reach. A place without coordinates or homes has zeros. Places on one spot
    are compared once; only what lies in neighbouring cubes of the globe is compared.
    """
    axes = ("x", "y", "z")
    cube = {f"cell_{a}": F.floor(F.col(a) / reach_km) for a in axes}
    spots = places.where("abs(lon) + abs(lat) < double('infinity')").groupBy("lon", "lat").agg(F.count("*").alias("n_places"))
    spots = spots.withColumns(on_sphere("lon", "lat")).withColumns(cube)
    around = F.array(*[F.struct(*[(F.floor(F.col(a) / reach_km) + F.lit(d)).alias(f"cell_{a}") for a, d in zip(axes, step)]) for step in itertools.product((-1, 0, 1), repeat=3)])
    homes = homes.withColumns(on_sphere("lon", "lat")).select("home", "people", *[F.col(a).alias(f"home_{a}") for a in axes], F.inline(around))
    straight = sum((F.col(a) - F.col(f"home_{a}")) ** 2 for a in axes)
    longest = 2 * EARTH_KM * math.sin(min(reach_km / EARTH_KM, math.pi) / 2)  # the straight line below an arc of that length
    met = spots.join(homes, list(cube)).where(straight <= longest**2)
    met = store(met.select("lon", "lat", "n_places", "home", "people"), "homes-in-reach")
    rivals = met.groupBy("home").agg(F.sum("n_places").alias("rivals"))
    found = met.join(rivals, "home").groupBy("lon", "lat").agg(
        F.count("*").alias("n_homes"), F.sum("people").alias("people"), F.sum(F.col("people") / F.col("rivals")).alias("shared")
    )
    return places.join(found, ["lon", "lat"], "left").na.fill(0, ["n_homes", "people", "shared"]).select(*places.columns, "n_homes", "people", "shared")
