"""Maps, grids, address lookup and link suggestions against plain versions."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from wardlink.functions.geometry import GEOMETRY_DDL
from wardlink.functions.thinning import thin
from wardlink.plans import boundaries as B
from wardlink.plans import census as C
from wardlink.plans import releases
from wardlink.sources.tables import Tables


def geometry(*polygons):
    return {"srid": 4326, "polygons": [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings] for rings in polygons]}


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
HOLE = [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]
SHAPES = [
    ("a", geometry([SQUARE, HOLE])),
    ("a", geometry([[(9, 9), (9, 7), (7, 9), (9, 9)]])),
    ("b", geometry([[(3, 3), (3, 6), (6.5, 6.5), (6, 3)]])),  # open ring
    ("c", None), ("d", geometry()), ("e", geometry([[(5.1, 5.1)]])), (None, geometry([[(-3, -3), (-1, -3), (-2, -1), (-3, -3)]])),
]


def plain_rings(shape):
    return [[[(v["x"], v["y"]) for v in ring] for ring in polygon] for polygon in (shape or {"polygons": []})["polygons"]]


def within(ring, x, y):
    """(strictly inside or on the ring, on the ring), by walking around it."""
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True, True
        if (y1 > y) != (y2 > y) and (cross > 0) == (y2 > y1):
            odd = not odd
    return odd, False


def plain_locate(shapes, x, y):
    def held(polygon):
        return bool(polygon) and within(polygon[0], x, y)[0] and not any(within(hole, x, y) == (True, False) for hole in polygon[1:])

    return sorted({name for name, shape in shapes if name is not None and any(map(held, plain_rings(shape)))})


def clip(ring, axis, border, keep_above):
    """The part of a ring on one side of a line."""
    result = []
    for a, b in zip(ring, ring[1:] + ring[:1]):
        inside = [(p[axis] >= border) == keep_above or p[axis] == border for p in (a, b)]
        if inside[0]:
            result.append(a)
        if inside[0] != inside[1]:
            t = (border - a[axis]) / (b[axis] - a[axis])
            result.append((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
    return result


def area(ring):
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1]))) / 2


def from_outline(point, line):
    def distance(a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        t = max(0, min(1, ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        return math.hypot(point[0] - a[0] - t * dx, point[1] - a[1] - t * dy)

    return min(distance(a, b) for a, b in zip(line, line[1:]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_thin_outlines_stay_near_the_true_ones(spark, data_root, folder):
    layer = spark.read.parquet(f"{data_root}/{folder}/base_districts.parquet").select("gid_2", "geometry").distinct()
    before = {r["gid_2"]: r["geometry"] for r in spark_rows(layer)}
    after = {r["gid_2"]: r["geometry"] for r in spark_rows(thin(layer, 0.001))}
    assert before.keys() == after.keys()
    dropped = 0
    for key, shape in before.items():
        assert (shape is None) == (after[key] is None)
        for old, new in zip(sum(plain_rings(shape), []), sum(plain_rings(after[key]), []), strict=True):
            assert new[0] == old[0] and new[-1] == old[-1] and (len(new) >= 4 or new == old)
            rest = iter(old)
            assert all(v in rest for v in new)
            assert all(from_outline(v, new) <= 0.001 for v in set(old) - set(new))
            dropped += len(old) - len(new)
    assert dropped > 50


def test_thinning_small_rings_and_nulls(spark):
    flat = [(0, 0), (1, 0.0001), (2, 0), (3, 0.0001), (0, 0)]
    corner = [(0, 0), (1, 0.0005), (2, 0), (2, 2), (0, 2), (0, 0)]
    rows = [(1, geometry([flat], [corner, flat])), (2, None), (3, geometry()), (4, geometry([[]]))]
    found = {r["n"]: r["geometry"] for r in spark_rows(thin(spark.createDataFrame(rows, f"n long, geometry {GEOMETRY_DDL}").coalesce(1), 0.001))}
    assert found == {1: geometry([flat], [[corner[0], *corner[2:]], flat]), 2: None, 3: geometry(), 4: geometry([[]])}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_equal_comparing_all_pairs(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    tables = Tables(spark, path)
    free_ids = {r["ward_id"] for r in releases.wards_without_census(spark, path).collect()}
    free = {(r["ward_id"], r["city_en"], r["dist_en"], r["ward_en"]) for r in spark_rows(B.measure_ward_area(spark, path)) if r["ward_id"] in free_ids}
    row_key = ["source_file", "sheet", "row_no"]
    totals = C.normalized_wards(tables.census_population).select(*row_key, "total")
    keys = defaultdict(lambda: [0, 0])
    for r in spark_rows(releases.unmatched_census_wards(spark, path).join(totals, row_key)):
        key = r["city_en"], r["dist_en"], r["ward_en"]
        if None not in key and key[2] != "tongso":
            keys[key][0] += 1
            keys[key][1] += r["total"] or 0
    names = ["city_en", "dist_en", "ward_en", "ward_id", "new_dist_en", "new_ward_en", "distance", "n_rows", "people"]
    expected = []
    for (city, dist, ward), counts in keys.items():
        near = [(edits(dist, d) + edits(ward, w), i, d, w) for i, c, d, w in free if c == city and (d == dist or w == ward)]
        least = min(near, default=(None,))[0]
        best = [(i, d, w, n) for n, i, d, w in near if n == least] or [(None,) * 4]
        expected += [dict(zip(names, (city, dist, ward, *found, *counts))) for found in best]
    found = spark_rows(releases.suggest_census_links(spark, path))
    assert expected and all(r["distance"] != 0 for r in found)
    assert_same_rows(found, expected, names)


@pytest.mark.parametrize("version", [0, 1, 2])
def test_population_by_boundary_version(spark, sf01, version):
    tables = Tables(spark, sf01)
    found = spark_rows(releases.ward_population_by_boundary_version(spark, sf01, version))
    split = {name: [r for r in found if r["boundaries"] == name] for name in ("earlier", "current")}
    columns = releases.WARD_POPULATION_COLUMNS
    assert_same_rows(split["current"], spark_rows(releases.ward_population_release(spark, sf01)), columns)
    if version:
        measured = B.measured_ward_boundaries(tables.base_wards, tables.base_districts, tables.city_ward_editions.where(F.col("edition") == version))
    else:
        measured = B._with_area(B.ward_hierarchy_job(spark, sf01))
    assert_same_rows(split["earlier"], spark_rows(releases.ward_population_table(C.normalized_wards(tables.census_population), measured)), columns)
    elsewhere = [[r for r in rows if r["city"] != B.rules.PATCH_REGION] for rows in split.values()]
    assert_same_rows(*elsewhere, columns)
    assert split["earlier"] != split["current"]
