import unicodedata
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.helpers import assert_same_rows, read_rows, spark_rows
from wardlink.functions import names as N
from wardlink.plans import analytics as A
from wardlink.plans import boundaries as B
from wardlink.plans import quality as Q
from wardlink.plans import releases as R

LABELS = ["city", "district", "ward", "city_title", "dist_title", "ward_title"]


@pytest.fixture(params=["sf01", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def census_wards(folder, table="census_population"):
    flat = brute.flatten(read_rows(folder, table), ("province", "district"))
    return brute.normalize(flat, ["city", "district", "ward"])


def nsum(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def test_province_rollup(spark, folder):
    rows = census_wards(folder)
    groups = defaultdict(list)
    for r in rows:
        groups[("country", None, None)].append(r)
        groups[("province", r["city"], None)].append(r)
        groups[("district", r["city"], r["district"])].append(r)
    exp = [
        dict(level=k[0], city=k[1], district=k[2], n_rows=len(v), total=nsum(x["total"] for x in v),
             urban=nsum(x["urban"] for x in v), rural=nsum(x["rural"] for x in v))
        for k, v in groups.items()
    ]
    cols = ["level", "city", "district", "n_rows", "total", "urban", "rural"]
    assert_same_rows(spark_rows(A.province_population_rollup(spark, folder)), exp, cols)


def test_urban_share(spark, folder):
    groups = defaultdict(list)
    for r in census_wards(folder):
        groups[(r["city"], r["district"])].append(r)
    exp = []
    for (c, d), v in groups.items():
        u = nsum(x["urban"] for x in v) or 0
        t = nsum(x["total"] for x in v) or 0
        exp.append(dict(city=c, district=d, urban=u, total=t, urban_share=(u / t if t else None)))
    cols = ["city", "district", "urban", "total", "urban_share"]
    assert_same_rows(spark_rows(A.urban_share_by_district(spark, folder)), exp, cols, digits=9)


def test_household_profile(spark, folder):
    flat = brute.flatten(read_rows(folder, "census_households"), ("province", "district"))
    norm = brute.normalize(flat, ["city"])
    groups = defaultdict(lambda: [0] * 7)
    for r in norm:
        for k in range(1, 8):
            groups[r["city"]][k - 1] += (r[f"u_size{k}"] or 0) + (r[f"r_size{k}"] or 0)
    exp = [dict(city=c, **{f"hh_{k}": v[k - 1] for k in range(1, 8)}, households=sum(v)) for c, v in groups.items()]
    cols = ["city"] + [f"hh_{k}" for k in range(1, 8)] + ["households"]
    assert_same_rows(spark_rows(A.household_profile_by_province(spark, folder)), exp, cols)


def test_persons_per_household(spark, folder):
    pop = census_wards(folder)
    hh = census_wards(folder, "census_households")

    def per_key(rows):
        out = defaultdict(list)
        for r in rows:
            k = tuple(r[c] for c in LABELS)
            if None not in k:
                out[k].append(r["total"])
        return {k: nsum(v) for k, v in out.items()}

    p, h = per_key(pop), per_key(hh)
    exp = []
    for k in set(p) & set(h):
        ratio = None if not h[k] or p[k] is None else p[k] / h[k]
        exp.append(dict(zip(LABELS, k), population=p[k], households=h[k], persons_per_household=ratio))
    cols = LABELS + ["population", "households", "persons_per_household"]
    assert_same_rows(spark_rows(A.persons_per_household(spark, folder)), exp, cols, digits=9)


def test_age_vs_ward_totals(spark, folder):
    ages = brute.normalize(brute.flatten(read_rows(folder, "census_ages"), ("province",)), ["city", "district"])
    wards = census_wards(folder)

    def per_key(rows):
        out = defaultdict(list)
        for r in rows:
            out[(r["city"], r["district"])].append(r["total"])
        return {k: nsum(v) for k, v in out.items()}

    a, w = per_key(ages), per_key(wards)
    exp = []
    for k, v in a.items():
        pair = None not in k and k in w
        wt = w[k] if pair else None
        exp.append(dict(city=k[0], district=k[1], age_total=v, ward_total=wt, diff=None if v is None or wt is None else v - wt))
    for k, v in w.items():
        if None in k or k not in a:
            exp.append(dict(city=k[0], district=k[1], age_total=None, ward_total=v, diff=None))
    cols = ["city", "district", "age_total", "ward_total", "diff"]
    assert_same_rows(spark_rows(A.age_vs_ward_totals(spark, folder)), exp, cols)


def test_conflicting_rows(spark, folder):
    groups = defaultdict(list)
    for r in census_wards(folder):
        groups[tuple(r[c] for c in LABELS)].append(r)
    exp = [
        dict(zip(LABELS, k), n_rows=len(v), n_figures=len({(x["total"], x["urban"], x["rural"]) for x in v}),
             n_files=len({x["source_file"] for x in v}))
        for k, v in groups.items() if len(v) >= 2
    ]
    cols = LABELS + ["n_rows", "n_figures", "n_files"]
    assert_same_rows(spark_rows(Q.conflicting_census_rows(spark, folder)), exp, cols)


def test_label_hygiene(spark, folder):
    counts = Counter()
    for table in ("census_population", "census_ages", "census_households"):
        for r in brute.dedupe(read_rows(folder, table)):
            for c in ("province", "district", "ward"):
                v = r.get(c)
                if v is not None and brute.MARKER not in v:
                    counts[v] += 1
    exp = []
    for label, n in counts.items():
        flags = dict(
            not_nfc=unicodedata.normalize("NFC", label) != label, nbsp="\xa0" in label, double_space="  " in label,
            edge_space=label[:1] in (" ", "\xa0") or label[-1:] in (" ", "\xa0"),
        )
        if any(flags.values()) or len(label) > 100:
            exp.append(dict(label=label, n_cells=n, length=len(label), **flags))
    cols = ["label", "n_cells", "not_nfc", "nbsp", "double_space", "edge_space", "length"]
    assert_same_rows(spark_rows(Q.label_hygiene(spark, folder)), exp, cols)


def test_subtotal_consistency(spark, folder):
    rows = brute.dedupe(read_rows(folder, "census_population"))
    by_sheet = defaultdict(list)
    for r in rows:
        by_sheet[(r["source_file"], r["sheet"])].append(dict(r))
    exp = []
    for key, sheet in by_sheet.items():
        sheet.sort(key=lambda r: r["row_no"])
        last = {"province": None, "district": None}
        for r in sheet:
            for c in last:
                if r[c] is None:
                    r[c] = last[c]
                else:
                    last[c] = r[c]

        def has(r, c):
            return r[c] is not None and brute.MARKER in r[c]

        leaves = [r for r in sheet if not any(has(r, c) for c in ("province", "district", "ward"))]
        for r in sheet:
            level = "sheet" if has(r, "province") else "province" if has(r, "district") else "district" if has(r, "ward") else None
            if level is None:
                continue
            cover = leaves if level != "district" else [x for x in leaves if x["district"] is not None and x["district"] == r["district"]]
            for m in ("total", "urban", "rural"):
                s = sum(x[m] or 0 for x in cover)
                exp.append(dict(source_file=key[0], sheet=key[1], row_no=r["row_no"], level=level, measure=m,
                                reported=r[m], leaf_sum=s, diff=None if r[m] is None else r[m] - s))
    cols = ["source_file", "sheet", "row_no", "level", "measure", "reported", "leaf_sum", "diff"]
    assert_same_rows(spark_rows(Q.subtotal_consistency(spark, folder)), exp, cols)


def test_report_row_audit(spark, folder):
    exp = []
    for report, table, tests, measures in (
        ("population", "census_population", ("province", "district"), Q.REPORT_MEASURES["population"]),
        ("ages", "census_ages", ("province",), Q.REPORT_MEASURES["ages"]),
        ("households", "census_households", ("province", "district"), Q.REPORT_MEASURES["households"]),
    ):
        raw = read_rows(folder, table)
        flat = {(r["source_file"], r["sheet"], r["row_no"]) for r in brute.flatten(raw, tests)}
        groups = defaultdict(list)
        for r in raw:
            groups[(r["source_file"], r["sheet"])].append(r)
        for (f, s), rs in groups.items():
            distinct = brute.dedupe(rs)
            kept = [r for r in distinct if (f, s, r["row_no"]) in flat]
            exp.append(dict(report=report, source_file=f, sheet=s, file_time=max(r["file_time"] for r in rs),
                            rows_in=len(rs), rows_distinct=len(distinct), rows_dropped=len(distinct) - len(kept),
                            rows_kept=len(kept), rows_blank=sum(1 for r in kept if any(r[m] is None for m in measures))))
    got = spark_rows(Q.report_row_audit(spark, folder))
    for g in got:
        g["file_time"] = g["file_time"].replace(tzinfo=None)
    for e in exp:
        e["file_time"] = e["file_time"].replace(tzinfo=None)
    cols = ["report", "source_file", "sheet", "rows_in", "rows_distinct", "rows_dropped", "rows_kept", "rows_blank"]
    assert_same_rows(got, exp, cols)


def test_title_vocabulary(spark, folder):
    exp = []
    for level, table, col in (("district", "base_districts", "type_2"), ("ward", "base_wards", "type_3")):
        counts = Counter(r[col] for r in read_rows(folder, table))
        titles = brute.by_library(N.canonical_title, counts)
        for raw, n in counts.items():
            exp.append(dict(level=level, raw_title=raw, canonical=titles[raw], n_units=n))
    assert_same_rows(spark_rows(Q.title_vocabulary(spark, folder)), exp, ["level", "raw_title", "canonical", "n_units"])


def hierarchy(folder):
    return brute.hierarchy(brute.clean_wards(read_rows(folder, "base_wards")), brute.clean_districts(read_rows(folder, "base_districts")))


def test_name_key_collisions(spark, folder):
    groups = defaultdict(list)
    for r in hierarchy(folder):
        k = (r["city_en"], r["dist_en"], r["ward_en"])
        if None not in k:
            groups[k].append(r)
    exp = [
        dict(city_en=k[0], dist_en=k[1], ward_en=k[2], n_wards=len(v), ward_ids=sorted(x["ward_id"] for x in v),
             n_titles=len({x["ward_title"] for x in v if x["ward_title"] is not None}))
        for k, v in groups.items() if len(v) >= 2
    ]
    cols = ["city_en", "dist_en", "ward_en", "n_wards", "ward_ids", "n_titles"]
    assert_same_rows(spark_rows(Q.name_key_collisions(spark, folder)), exp, cols)


def test_patch_coverage(spark, folder):
    base = [r for r in hierarchy(folder) if r["city"] == brute.REGION]
    recs = [
        dict(id=r["com_id"], ward_en=r["ward_en"], dist_en=r["dist_en"])
        for r in brute.with_keys(read_rows(folder, "city_wards"))
    ]

    def eq(a, b):
        return all(a[k] is not None and a[k] == b[k] for k in ("dist_en", "ward_en"))

    exp = [dict(side="base", id=b["ward_id"], dist_en=b["dist_en"], ward_en=b["ward_en"], n_matches=sum(eq(b, r) for r in recs)) for b in base]
    exp += [dict(side="replacement", id=r["id"], dist_en=r["dist_en"], ward_en=r["ward_en"], n_matches=sum(eq(r, b) for b in base)) for r in recs]
    assert_same_rows(spark_rows(Q.patch_coverage(spark, folder)), exp, ["side", "id", "dist_en", "ward_en", "n_matches"])


def test_bbox_and_centroid(spark, folder):
    exp = []
    for level, table, key in (("district", "base_districts", "gid_2"), ("ward", "base_wards", "gid_3")):
        for r in read_rows(folder, table):
            g = r["geometry"]
            vs = [v for poly in (g["polygons"] or []) for ring in poly for v in ring] if g else []
            xs, ys = [v["x"] for v in vs], [v["y"] for v in vs]
            exp.append(dict(level=level, id=r[key], min_x=min(xs) if xs else None, min_y=min(ys) if ys else None,
                            max_x=max(xs) if xs else None, max_y=max(ys) if ys else None))
    assert_same_rows(spark_rows(Q.boundary_bbox(spark, folder)), exp, ["level", "id", "min_x", "min_y", "max_x", "max_y"], digits=9)

    cent = []
    for r in read_rows(folder, "base_wards"):
        g = r["geometry"]
        a = mx = my = 0.0
        for poly in (g["polygons"] or []) if g else []:
            for i, ring in enumerate(poly):
                pts = [(v["x"], v["y"]) for v in ring]
                n = len(pts)
                ra = rx = ry = 0.0
                for j in range(n):
                    (x1, y1), (x2, y2) = pts[j], pts[(j + 1) % n]
                    c = x1 * y2 - x2 * y1
                    ra += c
                    rx += (x1 + x2) * c
                    ry += (y1 + y2) * c
                sign = (1 if ra >= 0 else -1) * (1 if i == 0 else -1)
                a += sign * ra / 2
                mx += sign * rx / 6
                my += sign * ry / 6
        ok = g is not None and abs(a) > 0
        cent.append(dict(gid_3=r["gid_3"], x=mx / a if ok else None, y=my / a if ok else None))
    got = {r["gid_3"]: r for r in spark_rows(Q.boundary_centroid(spark, folder))}
    assert len(got) == len(cent)
    for e in cent:
        g = got[e["gid_3"]]
        for c in ("x", "y"):
            if e[c] is None:
                assert g[c] is None
            else:
                # The plain sums here lose a few digits to cancellation; the job sums relative to each ring's first vertex.
                assert abs(g[c] - e[c]) < 1e-6


def test_ward_district_area(spark, folder):
    wards = defaultdict(list)
    for r in read_rows(folder, "base_wards"):
        wards[r["gid_2"]].append(brute.area_sqm(r["geometry"]))
    exp = []
    for d in read_rows(folder, "base_districts"):
        da = brute.area_sqm(d["geometry"])
        areas = wards.get(d["gid_2"], [])
        wa = sum(a for a in areas if a is not None)
        exp.append(dict(dist_id=d["gid_2"], district_area=da, ward_area=wa, n_wards=len(areas), ratio=wa / da if da else None))
    cols = ["dist_id", "district_area", "ward_area", "n_wards", "ratio"]
    assert_same_rows(spark_rows(Q.ward_district_area_check(spark, folder)), exp, cols, digits=0)


def test_geometry_validity(spark, folder):
    exp = []
    for layer, key in Q.LAYER_IDS.items():
        for r in read_rows(folder, layer):
            g = r["geometry"]
            if g is None or g["polygons"] is None:
                exp.append(dict(layer=layer, id=r[key], problem="null", n_rings=1))
                continue
            polys = g["polygons"]
            rings = [ring for poly in polys for ring in poly]
            if not polys or any(len(p) == 0 for p in polys):
                exp.append(dict(layer=layer, id=r[key], problem="empty", n_rings=1))
            checks = {
                "short_ring": sum(1 for ring in rings if len(ring) < 4),
                "open_ring": sum(1 for ring in rings if ring and (ring[0]["x"], ring[0]["y"]) != (ring[-1]["x"], ring[-1]["y"])),
                "bad_number": sum(1 for ring in rings if any(not all(map(lambda z: z == z and abs(z) != float("inf"), (v["x"], v["y"]))) for v in ring)),
            }
            for problem, n in checks.items():
                if n:
                    exp.append(dict(layer=layer, id=r[key], problem=problem, n_rings=n))
            shells = [p[0] for p in polys if p]
            if shells and all(brute.ring_area([(v["x"], v["y"]) for v in s]) == 0 for s in shells):
                exp.append(dict(layer=layer, id=r[key], problem="zero_area", n_rings=1))
    assert_same_rows(spark_rows(Q.geometry_validity(spark, folder)), exp, ["layer", "id", "problem", "n_rings"])


def test_density_rank_and_quantiles(spark, folder):
    release = spark_rows(R.ward_population_release(spark, folder))
    groups = defaultdict(list)
    for r in release:
        if r["pop_density"] is not None:
            groups[r["city"]].append(r)
    exp = []
    for city, rows in groups.items():
        for r in rows:
            rank = 1 + sum(1 for x in rows if x["pop_density"] > r["pop_density"])
            if rank <= 10:
                exp.append(dict(city=city, density_rank=rank, ward_id=r["ward_id"], district=r["district"], ward=r["ward"], pop_density=r["pop_density"]))
    cols = ["city", "density_rank", "ward_id", "district", "ward", "pop_density"]
    assert_same_rows(spark_rows(A.ward_density_rank(spark, folder)), exp, cols)

    for q in spark_rows(A.density_quantiles_approx(spark, folder)):
        values = sorted(r["pop_density"] for r in groups[q["city"]])
        n = len(values)
        assert q["n"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == q["value"]]
        assert any(abs(r - q["q"] * n) <= 0.01 * n + 1 for r in ranks)


def test_district_rollup_and_youth_share(spark, folder):
    release = spark_rows(R.ward_population_release(spark, folder))
    parent = {r["ward_id"]: r["dist_id"] for r in spark_rows(B.measure_ward_area(spark, folder))}
    groups = defaultdict(list)
    for r in release:
        if r["ward_id"] is not None:
            groups[parent[r["ward_id"]]].append(r)
    exp = []
    for d, rows in groups.items():
        total = nsum(r["total"] for r in rows)
        area = nsum(a for _, a in {(r["ward_id"], r["area_sqm"]) for r in rows})
        exp.append(dict(dist_id=d, n_rows=len(rows), total=total, urban=nsum(r["urban"] for r in rows),
                        rural=nsum(r["rural"] for r in rows), area_sqm=area,
                        pop_density=None if total is None or not area else float(round(total / area * 1e6))))
    cols = ["dist_id", "n_rows", "total", "urban", "rural", "area_sqm", "pop_density"]
    assert_same_rows(spark_rows(A.district_population_rollup(spark, folder)), exp, cols, digits=2)

    youth = defaultdict(int)
    for r in spark_rows(R.district_youth_release(spark, folder)):
        if r["dist_id"] is not None:
            youth[r["dist_id"]] += r["total_15_34"]
    pop = {e["dist_id"]: e["total"] for e in exp}
    share = [dict(dist_id=d, youth=y, population=pop[d], youth_share=(y / pop[d] if pop[d] else None)) for d, y in youth.items() if d in pop]
    assert_same_rows(spark_rows(A.youth_share_by_district(spark, folder)), share, ["dist_id", "youth", "population", "youth_share"], digits=9)


def test_match_diagnostics(spark, folder):
    m = spark_rows(R.match_census_wards(spark, folder))
    key = ("source_file", "sheet", "row_no")
    per_row = {tuple(r[k] for k in key): r for r in m}

    summary = Counter()
    tied = Counter()
    for r in per_row.values():
        summary[(r["city"], r["match_tier"])] += 1
        tied[(r["city"], r["match_tier"])] += r["match_count"] > 1
    exp = [dict(city=c, match_tier=t, n_rows=n, n_tied=tied[(c, t)]) for (c, t), n in summary.items()]
    assert_same_rows(spark_rows(R.match_tier_summary(spark, folder)), exp, ["city", "match_tier", "n_rows", "n_tied"])

    ids = defaultdict(set)
    for r in m:
        if r["match_count"] >= 2:
            ids[tuple(r[k] for k in key)].add(r["ward_id"])
    exp = [dict(**{k: v for k, v in zip(key, k2)}, city=per_row[k2]["city"], district=per_row[k2]["district"], ward=per_row[k2]["ward"],
                match_tier=per_row[k2]["match_tier"], match_count=per_row[k2]["match_count"], ward_ids=sorted(s)) for k2, s in ids.items()]
    cols = list(key) + ["city", "district", "ward", "match_tier", "match_count", "ward_ids"]
    assert_same_rows(spark_rows(R.tied_ward_matches(spark, folder)), exp, cols)

    taken = {r["ward_id"] for r in m if r["ward_id"] is not None}
    boundaries = spark_rows(B.measure_ward_area(spark, folder))
    exp = {r["ward_id"]: dict(ward_id=r["ward_id"], city=r["city"], district=r["district"], ward=r["ward"]) for r in boundaries if r["ward_id"] not in taken}
    assert_same_rows(spark_rows(R.wards_without_census(spark, folder)), list(exp.values()), ["ward_id", "city", "district", "ward"])

    norm = {tuple(r[k] for k in key): r for r in census_wards(folder)}
    rows_by_ward = defaultdict(set)
    for r in m:
        if r["ward_id"] is not None:
            rows_by_ward[r["ward_id"]].add(tuple(r[k] for k in key))
    exp = [dict(ward_id=w, n_rows=len(s), n_labels=len({tuple(norm[k][c] for c in LABELS) for k in s})) for w, s in rows_by_ward.items() if len(s) >= 2]
    assert_same_rows(spark_rows(R.shared_boundary_matches(spark, folder)), exp, ["ward_id", "n_rows", "n_labels"])


def test_replacement_population_check(spark, folder):
    region = [r for r in hierarchy(folder) if r["city"] == brute.REGION]
    totals = defaultdict(list)
    for r in spark_rows(R.ward_population_release(spark, folder)):
        if r["ward_id"] is not None:
            totals[r["ward_id"]].append(r["total"])
    exp = []
    for rec in brute.with_keys(read_rows(folder, "city_wards")):
        keys = dict(ward_en=rec["ward_en"], dist_en=rec["dist_en"])
        for b in region:
            if all(keys[k] is not None and keys[k] == b[k] for k in keys):
                t = nsum(totals.get(b["ward_id"], []))
                p = rec["pop_2019"]
                exp.append(dict(source_id=rec["com_id"], ward_id=b["ward_id"], pop_2019=p, census_total=t,
                                diff=None if t is None or p is None else t - p))
    cols = ["source_id", "ward_id", "pop_2019", "census_total", "diff"]
    assert_same_rows(spark_rows(A.replacement_population_check(spark, folder)), exp, cols)


def test_patch_area_change(spark, folder):
    base = [r for r in brute.clean_districts(read_rows(folder, "base_districts")) if r["city"] == brute.REGION]
    recs = []
    for rec in brute.with_keys(read_rows(folder, "city_districts")):
        g = rec["geometry"]
        lonlat = None if g is None else {"polygons": [[[dict(zip("xy", brute.utm_inverse(v["x"], v["y"]))) for v in ring] for ring in poly] for poly in g["polygons"]]}
        recs.append((rec["dist_en"], brute.area_sqm(lonlat)))
    exp = []
    for b in base:
        areas = [a for k, a in recs if b["dist_en"] is not None and k == b["dist_en"]]
        base_area = brute.area_sqm(b["geometry"])
        new = sum(a for a in areas if a is not None) if areas else None
        exp.append(dict(dist_id=b["dist_id"], district=b["district"], base_area_sqm=base_area, n_records=len(areas),
                        new_area_sqm=new, ratio=None if new is None or not base_area else new / base_area))
    cols = ["dist_id", "district", "base_area_sqm", "n_records", "new_area_sqm", "ratio"]
    assert_same_rows(spark_rows(Q.patch_area_change(spark, folder)), exp, cols, digits=0)


def test_household_density(spark, folder):
    release = spark_rows(R.ward_household_release(spark, folder))
    classes = ["urban_1", "urban_2", "urban_3", "urban_4", "urban_5", "rural_1_2", "rural_3", "rural_4", "rural_5"]
    exp = []
    for r in release:
        h = sum(r[c] or 0 for c in classes)
        exp.append(dict(ward_id=r["ward_id"], city=r["city"], district=r["district"], ward=r["ward"], households=h,
                        area_sqm=r["area_sqm"], hh_density=brute.density(h, r["area_sqm"])))
    cols = ["ward_id", "city", "district", "ward", "households", "area_sqm", "hh_density"]
    assert_same_rows(spark_rows(A.household_density(spark, folder)), exp, cols)


def test_quarantine_tables(spark, folder):
    import os
    import tempfile

    out = tempfile.mkdtemp(prefix="run-")
    problems = spark_rows(Q.write_quarantine(spark, folder, out))
    for layer, key in Q.LAYER_IDS.items():
        stored = spark.read.parquet(os.path.join(out, layer))
        clean, failing = stored.where("failing = 'false'"), stored.where("failing = 'true'")
        ids = {p["id"] for p in problems if p["layer"] == layer}
        assert {r[key] for r in failing.select(key).collect()} == ids
        assert clean.count() + failing.count() == len(read_rows(folder, layer))
        assert not ids & {r[key] for r in clean.select(key).collect()}
