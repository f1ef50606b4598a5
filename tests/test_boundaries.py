import pytest

from tests import brute
from tests.helpers import assert_same_rows, read_rows, spark_rows
from wardlink.plans import boundaries as B

ATTRS = ["city", "city_en", "dist_id", "district", "dist_title", "dist_en", "dist_title_en"]
WARD_ATTRS = ATTRS + ["ward_id", "ward", "ward_title", "ward_en", "ward_title_en"]


@pytest.fixture(params=["sf01", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_clean_base_districts(spark, folder):
    got = spark_rows(B.clean_base_districts(spark, folder))
    exp = brute.clean_districts(read_rows(folder, "base_districts"))
    assert_same_rows(got, exp, ATTRS + ["geometry"])


def test_clean_base_wards(spark, folder):
    cols = ["dist_id", "ward_id", "ward", "ward_title", "ward_en", "ward_title_en"]
    got = spark_rows(B.clean_base_wards(spark, folder))
    exp = brute.clean_wards(read_rows(folder, "base_wards"))
    assert_same_rows(got, exp, cols)


def test_ward_hierarchy(spark, folder):
    got = spark_rows(B.ward_hierarchy_job(spark, folder), WARD_ATTRS)
    d = brute.clean_districts(read_rows(folder, "base_districts"))
    w = brute.clean_wards(read_rows(folder, "base_wards"))
    assert_same_rows(got, brute.hierarchy(w, d), WARD_ATTRS)


def _records(folder, name, word_cols):
    recs = read_rows(folder, name)
    out = []
    keys = {key: brute.english_keys((r[col] for r in recs), word) for col, key, word in word_cols}
    for r in recs:
        row = {"source_id": r["dist_id"] if name == "city_districts" else r["com_id"]}
        for col, key, _ in word_cols:
            row[key] = keys[key][r[col]]
        row["area_sqm"] = brute.area_sqm(_lonlat(r["geometry"]))
        out.append(row)
    return out


def _lonlat(geom):
    if geom is None:
        return None
    return {
        "srid": 4326,
        "polygons": [[[dict(zip("xy", brute.utm_inverse(v["x"], v["y"]))) for v in ring] for ring in poly] for poly in geom["polygons"]],
    }


def test_clean_city_wards_geometry(spark, sf001):
    got = {r["source_id"]: r for r in spark_rows(B.clean_city_wards_job(spark, sf001))}
    for rec in read_rows(sf001, "city_wards"):
        g = got[rec["com_id"]]["geometry"]
        if rec["geometry"] is None:
            assert g is None
            continue
        assert g["srid"] == 4326
        for poly_in, poly_out in zip(rec["geometry"]["polygons"], g["polygons"]):
            for ring_in, ring_out in zip(poly_in, poly_out):
                assert len(ring_in) == len(ring_out)
                for v_in, v_out in list(zip(ring_in, ring_out))[:5]:
                    lon, lat = brute.utm_inverse(v_in["x"], v_in["y"])
                    assert abs(lon - v_out["x"]) < 1e-7 and abs(lat - v_out["y"]) < 1e-7


def test_measured_district_release(spark, folder):
    got = spark_rows(B.measure_district_area(spark, folder))
    base = brute.clean_districts(read_rows(folder, "base_districts"))
    for r in base:
        r["area_sqm"] = brute.area_sqm(r["geometry"])
    recs = _records(folder, "city_districts", [("dist_name", "dist_en", ("District", "Quan"))])
    out = [r for r in base if r["city"] != brute.REGION]
    for r in base:
        if r["city"] == brute.REGION:
            for rec in recs:
                if r["dist_en"] is not None and r["dist_en"] == rec["dist_en"]:
                    out.append(dict(r, area_sqm=rec["area_sqm"]))
    assert_same_rows(got, out, ATTRS + ["area_sqm"], digits=0)


def test_measured_ward_release(spark, folder):
    got = spark_rows(B.measure_ward_area(spark, folder))
    d = brute.clean_districts(read_rows(folder, "base_districts"))
    w = brute.clean_wards(read_rows(folder, "base_wards"))
    base = brute.hierarchy(w, d)
    for r in base:
        r["area_sqm"] = brute.area_sqm(r["geometry"])
    recs = _records(
        folder, "city_wards", [("com_name", "ward_en", ("Ward", "Phuong")), ("dist_name", "dist_en", ("District", "Quan"))]
    )
    out = [r for r in base if r["city"] != brute.REGION]
    for r in base:
        if r["city"] == brute.REGION:
            for rec in recs:
                if all(r[k] is not None and r[k] == rec[k] for k in ("dist_en", "ward_en")):
                    out.append(dict(r, area_sqm=rec["area_sqm"]))
    assert_same_rows(got, out, WARD_ATTRS + ["area_sqm"], digits=0)


def test_release_geometry_rows_match_measured(spark, sf01):
    rel = B.ward_boundaries_job(spark, sf01)
    meas = B.measure_ward_area(spark, sf01)
    assert rel.count() == meas.count()
    assert rel.columns == WARD_ATTRS + ["geometry"]


def test_equal_area_round_trip(spark, sf001):
    proj = B.project_equal_area(spark, sf001)
    back = {r["gid_3"]: r["geometry"] for r in spark_rows(B.equal_area_to_lonlat(proj))}
    for rec in read_rows(sf001, "base_wards"):
        g = back[rec["gid_3"]]
        for poly_in, poly_out in zip(rec["geometry"]["polygons"], g["polygons"]):
            for ring_in, ring_out in zip(poly_in, poly_out):
                for a, b in zip(ring_in, ring_out):
                    assert abs(a["x"] - b["x"]) < 1e-8 and abs(a["y"] - b["y"]) < 1e-8


def test_keep_missing_region_wards(spark, folder):
    dropped = spark_rows(B.ward_boundaries_job(spark, folder), WARD_ATTRS)
    kept = spark_rows(B.ward_boundaries_keep_missing(spark, folder), WARD_ATTRS)
    base = [r for r in brute.hierarchy(brute.clean_wards(read_rows(folder, "base_wards")), brute.clean_districts(read_rows(folder, "base_districts")))]
    recs = [dict(ward_en=r["ward_en"], dist_en=r["dist_en"]) for r in brute.with_keys(read_rows(folder, "city_wards"))]
    missing = [b for b in base if b["city"] == brute.REGION and not any(all(b[k] is not None and b[k] == r[k] for k in ("dist_en", "ward_en")) for r in recs)]
    assert_same_rows(kept, dropped + missing, WARD_ATTRS)


def test_keep_missing_region_districts(spark, folder):
    dropped = spark_rows(B.district_boundaries_job(spark, folder), ATTRS)
    kept = spark_rows(B.district_boundaries_keep_missing(spark, folder), ATTRS)
    base = brute.clean_districts(read_rows(folder, "base_districts"))
    keys = [r["dist_en"] for r in brute.with_keys(read_rows(folder, "city_districts"))]
    missing = [b for b in base if b["city"] == brute.REGION and not any(b["dist_en"] is not None and b["dist_en"] == k for k in keys)]
    assert_same_rows(kept, dropped + missing, ATTRS)


def _replacements(folder, table, keys):
    """Replacement records by their name keys, with the polygons in longitude and latitude."""
    found = [{key: r[key] for key, _, _ in keys} | {"geometry": _lonlat(r["geometry"])} for r in brute.with_keys(read_rows(folder, table))]
    return [r for r in found if None not in [r[key] for key, _, _ in keys]]


def _swapped(base, records, keys):
    kept = [r for r in base if r["city"] != brute.REGION]
    return kept + [r | {"geometry": new["geometry"]} for r in base if r["city"] == brute.REGION for new in records if all(r[k] == new[k] for k in keys)]


DISTRICT_KEY = ("dist_en", "dist_name", ("District", "Quan"))


def test_clean_city_districts(spark, folder):
    expected = [{"dist_en": r["dist_en"], "source_id": r["dist_id"], "geometry": _lonlat(r["geometry"])} for r in brute.with_keys(read_rows(folder, "city_districts"))]
    got = spark_rows(B.clean_city_districts_job(spark, folder))
    _same_places(got, expected, ["dist_en", "source_id"])


def test_district_release_geometry(spark, folder):
    base = brute.clean_districts(read_rows(folder, "base_districts"))
    expected = _swapped(base, _replacements(folder, "city_districts", [DISTRICT_KEY]), ["dist_en"])
    _same_places(spark_rows(B.district_boundaries_job(spark, folder)), expected, ATTRS)


def test_ward_release_geometry(spark, folder):
    base = brute.hierarchy(brute.clean_wards(read_rows(folder, "base_wards")), brute.clean_districts(read_rows(folder, "base_districts")))
    keys = [("ward_en", "com_name", ("Ward", "Phuong")), DISTRICT_KEY]
    expected = _swapped(base, _replacements(folder, "city_wards", keys), ["ward_en", "dist_en"])
    _same_places(spark_rows(B.ward_boundaries_job(spark, folder)), expected, WARD_ATTRS)


def _same_places(got, expected, columns):
    """Equal attributes, and every vertex within 1e-7 degrees."""

    def vertices(row):
        polygons = (row["geometry"] or {}).get("polygons")
        return None if polygons is None else [(v["x"], v["y"]) for p in polygons for ring in p for v in ring]

    def order(row):
        return repr([row[c] for c in columns]), repr([(round(x, 4), round(y, 4)) for x, y in (vertices(row) or [])[:2]])

    got, expected = sorted(got, key=order), sorted(expected, key=order)
    assert [[r[c] for c in columns] for r in got] == [[r[c] for c in columns] for r in expected]
    for a, b in zip(map(vertices, got), map(vertices, expected)):
        assert (a is None) == (b is None)
        assert a is None or len(a) == len(b)
        for (x, y), (u, v) in zip(a or [], b or []):
            assert abs(x - u) < 1e-7 and abs(y - v) < 1e-7 or (x != x and u != u) or (x, y) == (u, v)
