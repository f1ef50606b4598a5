"""Overlaps of polygon layers, linked groups, urban centres and people within reach, against plain versions."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.test_maps import plain_rings, within
from wardlink.functions.geometry import GEOMETRY_DDL
from wardlink.operators.components import connect
from wardlink.operators.reach import EARTH_KM, share_people


def staircase(rng, x, y, steps):
    """A ring of whole-numbered corners: up in steps, then straight back."""
    ring, height = [(x, y)], 0
    for k in range(steps):
        height += rng.randint(1, 3)
        ring += [(x + k, y + height), (x + k + 1, y + height)]
    return ring + [(x + steps, y), (x, y)]


def groups(links):
    """Least member of each node's group, by merging."""
    root = {}

    def find(n):
        while root.setdefault(n, n) != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in root if find(n) != n}


def test_connect_chains_rings_and_stars(spark):
    rng = random.Random(3)
    chain = [(k * 7919 % 1009, (k + 1) * 7919 % 1009) for k in range(300)]
    star = [(2000, 2000 + k) for k in range(1, 200)]
    mixed = [(rng.randint(3000, 3200), rng.randint(3000, 3200)) for _ in range(120)]
    links = chain + star + mixed + [(5000, 5000), chain[0]]
    found = {r["node"]: r["root"] for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups(links)
    assert connect(spark.createDataFrame([], "a long, b long")).count() == 0


def arc(a, b):
    """Great-circle distance in kilometres of two (lon, lat)."""
    (x1, y1), (x2, y2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("reach", [5.0, 400.0])
def test_people_are_shared_among_places_in_reach(spark, reach):
    rng = random.Random(8)
    around = [(180.0, 0.0), (0.0, 90.0), (106.0, 10.0)]  # the date line, a pole and an ordinary place
    spots = [((x + rng.gauss(0, 0.04) + 180) % 360 - 180, max(-90.0, min(90.0, y + rng.gauss(0, 0.04)))) for x, y in around for _ in range(25)]
    places = list(enumerate(spots[::2])) + [(900, spots[0]), (901, (None, 1.0)), (902, (float("nan"), 1.0)), (903, (50.0, 50.0))]
    homes = [(f"h{k}", *spot, rng.randint(0, 900)) for k, spot in enumerate(spots[1::2])]
    found = share_people(
        spark.createDataFrame([(k, *p) for k, p in places], "id long, lon double, lat double"),
        spark.createDataFrame(homes, "home string, lon double, lat double, people long"), reach,
    )
    known = {k: p for k, p in places if None not in p and p[0] == p[0]}
    met = {k: [h for h in homes if k in known and arc(known[k], h[1:3]) <= reach] for k, _ in places}
    rivals = defaultdict(int)
    for reached in met.values():
        for home in reached:
            rivals[home] += 1
    expected = {k: pytest.approx((len(hs), sum(h[3] for h in hs), sum(h[3] / rivals[h] for h in hs))) for k, hs in met.items()}
    rows = {r["id"]: (r["n_homes"], r["people"], r["shared"]) for r in found.collect()}
    assert rows == expected and sum(map(len, met.values())) > 20
