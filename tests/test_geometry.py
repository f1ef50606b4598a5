"""Geometry functions: fixture values and properties over many random polygons at once."""

import math
import random

from pyspark.sql import functions as F

from tests import brute
from wardlink.functions import geometry as G
from wardlink.functions import names as N


def ring(points):
    pts = list(points) + [points[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def star(rng, cx, cy, r):
    """A simple (star-shaped) polygon around (cx, cy) with 3-12 vertices."""
    n = rng.randint(3, 12)
    angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    return [(cx + rng.uniform(0.3, 1.0) * r * math.cos(a), cy + rng.uniform(0.3, 1.0) * r * math.sin(a)) for a in angles]


def geom_df(spark, geoms):
    return spark.createDataFrame([(i, g) for i, g in enumerate(geoms)], f"i int, geometry {G.GEOMETRY_DDL}")


def test_fixture_values(spark):
    boxes = [
        {"srid": 4326, "polygons": [[ring([(106.70, 10.77), (106.71, 10.77), (106.71, 10.78), (106.70, 10.78)])]]},
        {"srid": 4326, "polygons": [[ring([(106, 10), (107, 10), (107, 11), (106, 11)])]]},
        {"srid": 4326, "polygons": [[ring([(0, 0), (4, 0), (4, 3), (0, 3)]), ring([(1, 1), (1, 2), (2, 2), (2, 1)])], [ring([(5, 5), (7, 5), (7, 7), (5, 7)])]]},
        {"srid": 4326, "polygons": []},
        None,
    ]
    out = geom_df(spark, boxes).orderBy("i").select(G.area_sqm("geometry").alias("a"), G.planar_area("geometry").alias("p")).collect()
    assert abs(out[0]["a"] - 1209771.03) < 0.01
    assert abs(out[1]["a"] - 12108188648.31) < 0.01
    assert out[2]["p"] == 12 - 1 + 4
    assert out[3]["p"] == 0 and out[4]["p"] is None


def test_area_ignores_winding_and_start_and_adds_over_parts(spark):
    rng = random.Random(7)
    geoms, variants = [], []
    for _ in range(60):
        cx, cy = rng.uniform(102, 109), rng.uniform(8, 23)
        shell = star(rng, cx, cy, 0.05)
        k = rng.randrange(len(shell))
        geoms.append({"srid": 4326, "polygons": [[ring(shell)]]})
        variants.append({"srid": 4326, "polygons": [[ring((shell[k:] + shell[:k])[::-1])]]})
    df = geom_df(spark, geoms + variants + [{"srid": 4326, "polygons": geoms[0]["polygons"] + geoms[1]["polygons"]}])
    areas = [r["a"] for r in df.orderBy("i").select(G.area_sqm("geometry").alias("a")).collect()]
    for a, b in zip(areas[:60], areas[60:120]):
        assert abs(a - b) <= 1e-9 * a
    assert abs(areas[120] - (areas[0] + areas[1])) <= 1e-9 * areas[120]
    for g, a in zip(geoms, areas):
        assert abs(a - brute.area_sqm(g)) <= 1e-6 * a


def test_equal_area_round_trip_and_centroid_symmetry(spark):
    rng = random.Random(11)
    geoms = [{"srid": 4326, "polygons": [[ring(star(rng, rng.uniform(-170, 170), rng.uniform(-80, 80), 1.0))]]} for _ in range(40)]
    df = geom_df(spark, geoms)
    back = df.select("i", G.from_equal_area(G.to_equal_area("geometry")).alias("g")).orderBy("i").collect()
    for g, r in zip(geoms, back):
        for v, w in zip(g["polygons"][0][0], r["g"]["polygons"][0][0]):
            assert abs(v["x"] - w["x"]) < 1e-9 and abs(v["y"] - w["y"]) < 1e-9
    square = {"srid": 4326, "polygons": [[ring([(2, 2), (6, 2), (6, 6), (2, 6)]), ring([(3, 3), (3, 5), (5, 5), (5, 3)])]]}
    c = geom_df(spark, [square]).select(G.centroid("geometry").alias("c")).first()["c"]
    assert abs(c["x"] - 4) < 1e-12 and abs(c["y"] - 4) < 1e-12


def test_ascii_key_is_idempotent(spark):
    words = ["Thành phố Hồ Chí Minh", "Đắk Lắk", "Bà Rịa-Vũng Tàu", "Ea H'leo", "Phường 04", "Xã Ẳng Nưa"]
    df = spark.createDataFrame([(w,) for w in words], "w string").select(N.ascii_key("w").alias("k"))
    once = [r["k"] for r in df.collect()]
    twice = [r[0] for r in df.select(N.ascii_key("k")).collect()]
    assert once == twice and all(k.isascii() for k in once)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from wardlink.plans import census as C
    from wardlink.sources.tables import read_table

    table = read_table(spark, sf001, "census_population")
    a = sorted(tuple(r) for r in C.flatten_population(table).collect())
    b = sorted(tuple(r) for r in C.flatten_population(table.repartition(7, F.rand(3))).collect())
    c = sorted(tuple(r) for r in C.flatten_population(table.coalesce(1)).collect())
    assert a == b == c
