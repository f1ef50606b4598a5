"""Plain-Python versions of the jobs, row by row, used as the expected side of tests.

They follow the written rules directly (Python string methods, loops, math)
and share no code with the Spark implementation except the rule data.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

from pyspark.sql import SparkSession

from wardlink import rules
from wardlink.functions import names as N

MARKER = rules.SUBTOTAL_MARKER
REGION = rules.PATCH_REGION


def by_library(function, values):
    """What one of the library's title functions makes of each value; tests/test_names.py checks these by hand."""
    rows = [(v,) for v in set(values) if v is not None]
    table = SparkSession.getActiveSession().createDataFrame(rows, "s string")
    return {None: None} | dict(map(tuple, table.select("s", function("s")).collect()))


def ascii_key(s):
    if s is None:
        return None
    s = s.replace("đ", "d").replace("Đ", "D").replace("\xa0", " ")
    out = []
    for ch in s:
        dec = unicodedata.normalize("NFD", ch)
        out.append("".join(c for c in dec if not unicodedata.combining(c)))
    return "".join(out).lower().replace(" ", "")


def canonical_number(s):
    if s is not None and s != "" and all(c in "0123456789" for c in s):
        return str(int(s))
    return s


def clean_names(names, fixes):
    bare = {n: n and n.split("(")[0] for n in names}
    untitled = by_library(N.strip_title, bare.values())
    return {n: fixes.get(untitled[b], untitled[b]) for n, b in bare.items()}


def clean_districts(rows):
    out = []
    names, titles = clean_names((r["name_2"] for r in rows), rules.DISTRICT_NAME_FIXES), by_library(N.canonical_title, (r["type_2"] for r in rows))
    for r in rows:
        d, t = names[r["name_2"]], titles[r["type_2"]]
        out.append(
            dict(
                city=r["name_1"], city_en=ascii_key(r["name_1"]), dist_id=r["gid_2"], district=d, dist_title=t,
                dist_en=ascii_key(d), dist_title_en=ascii_key(t), geometry=r["geometry"],
            )
        )
    return out


def clean_wards(rows):
    out = []
    names, titles = clean_names((r["name_3"] for r in rows), rules.WARD_NAME_FIXES), by_library(N.canonical_title, (r["type_3"] for r in rows))
    for r in rows:
        w = names[r["name_3"]]
        if r["gid_3"] in rules.WARD_NAME_BY_ID:
            w = rules.WARD_NAME_BY_ID[r["gid_3"]]
        t = titles[r["type_3"]]
        out.append(
            dict(dist_id=r["gid_2"], ward_id=r["gid_3"], ward=w, ward_title=t, ward_en=ascii_key(w),
                 ward_title_en=ascii_key(t), geometry=r["geometry"])
        )
    return out


DIST_ATTRS = ["city", "city_en", "dist_id", "district", "dist_title", "dist_en", "dist_title_en"]


def hierarchy(wards, districts):
    by_id = {d["dist_id"]: d for d in districts}
    out = []
    for w in wards:
        d = by_id.get(w["dist_id"])
        if d is None or w["dist_id"] is None:
            continue
        row = {k: d[k] for k in DIST_ATTRS}
        row.update({k: w[k] for k in ["ward_id", "ward", "ward_title", "ward_en", "ward_title_en", "geometry"]})
        out.append(row)
    return out


def english_keys(values, word):
    """Key of each English label."""
    keys = {v: v and v.replace(word[0], word[1]).lower().replace(" ", "") for v in values}
    untitled = by_library(lambda c: N.strip_title(c, rules.ASCII_TITLES), keys.values())
    return {v: untitled[k] for v, k in keys.items()}


def with_keys(records):
    """The replacement layer's records with their name keys."""
    wards = english_keys((r["com_name"] for r in records), ("Ward", "Phuong")) if records and "com_name" in records[0] else {}
    districts = english_keys((r["dist_name"] for r in records), ("District", "Quan"))
    return [dict(r, dist_en=districts[r["dist_name"]], ward_en=wards.get(r.get("com_name"))) for r in records]


def patch(base, records, keys):
    out = [r for r in base if r["city"] != REGION]
    for r in base:
        if r["city"] != REGION:
            continue
        for rec in records:
            if all(r[k] is not None and r[k] == rec[k] for k in keys):
                row = dict(r)
                row["geometry"] = rec["geometry"]
                out.append(row)
    return out


# Geometry -------------------------------------------------------------------

A = 6378137.0
FLAT = 1 / 298.257223563
E2 = FLAT * (2 - FLAT)
E = math.sqrt(E2)
K = math.cos(math.radians(30)) / math.sqrt(1 - E2 * math.sin(math.radians(30)) ** 2)


def equal_area_xy(lon, lat):
    s = math.sin(math.radians(lat))
    q = (1 - E2) * (s / (1 - E2 * s * s) + math.atanh(E * s) / E)
    return A * K * math.radians(lon), A * q / (2 * K)


def ring_area(pts):
    n = len(pts)
    if n == 0:
        return 0.0
    x0, y0 = pts[0]
    s = 0.0
    for i in range(n):
        ax, ay = pts[i]
        bx, by = pts[(i + 1) % n]
        s += (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
    return s / 2


def planar_area(geom, project=None):
    if geom is None or geom["polygons"] is None:
        return None
    total = 0.0
    for poly in geom["polygons"]:
        for i, ring in enumerate(poly):
            pts = [(v["x"], v["y"]) for v in ring]
            if project:
                pts = [project(x, y) for x, y in pts]
            a = abs(ring_area(pts))
            total += a if i == 0 else -a
    return total


def area_sqm(geom):
    return planar_area(geom, equal_area_xy)


def utm_inverse(easting, northing, zone=48):
    """Inverse transverse Mercator by Newton iteration on the forward series (independent of the inverse series)."""
    n = FLAT / (2 - FLAT)
    big_a = A / (1 + n) * (1 + n * n / 4 + n**4 / 64)
    alpha = (n / 2 - 2 * n * n / 3 + 5 * n**3 / 16, 13 * n * n / 48 - 3 * n**3 / 5, 61 * n**3 / 240)
    lon0 = math.radians(zone * 6 - 183)

    def forward(lat, lon):
        phi = math.radians(lat)
        lam = math.radians(lon) - lon0
        t = math.sinh(math.atanh(math.sin(phi)) - 2 * math.sqrt(n) / (1 + n) * math.atanh(2 * math.sqrt(n) / (1 + n) * math.sin(phi)))
        xi_p = math.atan2(t, math.cos(lam))
        eta_p = math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
        e_ = eta_p + sum(a * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p) for j, a in enumerate(alpha, 1))
        x_ = xi_p + sum(a * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p) for j, a in enumerate(alpha, 1))
        return 500000 + 0.9996 * big_a * e_, 0.9996 * big_a * x_

    lat, lon = northing / 111000.0, math.degrees(lon0)
    for _ in range(60):
        e0, n0 = forward(lat, lon)
        h = 1e-7
        e1, n1 = forward(lat + h, lon)
        e2, n2 = forward(lat, lon + h)
        j11, j12, j21, j22 = (e1 - e0) / h, (e2 - e0) / h, (n1 - n0) / h, (n2 - n0) / h
        det = j11 * j22 - j12 * j21
        de, dn = easting - e0, northing - n0
        dlat = (j22 * de - j12 * dn) / det
        dlon = (-j21 * de + j11 * dn) / det
        lat += dlat
        lon += dlon
        if abs(dlat) < 1e-13 and abs(dlon) < 1e-13:
            break
    return lon, lat


# Census ---------------------------------------------------------------------

KEY = ("source_file", "sheet", "row_no")


def dedupe(rows):
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[k] for k in KEY), r)
    return list(seen.values())


def flatten(rows, test_cols):
    rows = dedupe(rows)
    by_sheet = defaultdict(list)
    for r in rows:
        by_sheet[(r["source_file"], r["sheet"])].append(dict(r))
    out = []
    for _, sheet in by_sheet.items():
        sheet.sort(key=lambda r: r["row_no"])
        last = {"province": None, "district": None}
        for r in sheet:
            for c in ("province", "district"):
                if r[c] is None:
                    r[c] = last[c]
                else:
                    last[c] = r[c]
            if any(r[c] is not None and MARKER in r[c] for c in test_cols):
                continue
            r["city"] = r.pop("province")
            out.append(r)
    return out


def fix_city(s):
    if s is None:
        return None
    for a, b in rules.CITY_LABEL_FIXES:
        s = s.replace(a, b)
    return s


def fix_ward(s):
    if s is None:
        return None
    for a, b in rules.WARD_LABEL_FIXES:
        s = s.replace(a, b)
    return s


PREFIX = {"city": "city", "district": "dist", "ward": "ward"}


def normalize(rows, levels):
    out = []
    rows = [dict(r, city=fix_city(r["city"])) | ({"ward": fix_ward(r["ward"])} if "ward" in levels else {}) for r in rows]
    labels = {r[lv].replace(" ", "") for r in rows for lv in levels if r[lv] is not None}
    untitled, titles = by_library(N.strip_title, labels), by_library(N.canonical_title, labels)
    for r in rows:
        for lv in levels:
            s = r[lv]
            if s is None:
                name = title = None
            else:
                s = s.replace(" ", "")
                name = canonical_number(untitled[s])
                title = titles[s]
            p = PREFIX[lv]
            r[lv] = name
            r[f"{p}_title"] = title
            r[f"{p}_en"] = ascii_key(name)
            r[f"{p}_title_en"] = ascii_key(title)
        out.append(r)
    return out


WARD_TIERS = [
    ["city", "district", "ward", "dist_title", "ward_title"],
    ["city_en", "dist_en", "ward_en", "dist_title_en", "ward_title_en"],
    ["city", "district", "ward"],
    ["city_en", "dist_en", "ward_en"],
]
DISTRICT_TIERS = [
    ["city", "district", "dist_title"],
    ["city_en", "dist_en", "dist_title_en"],
    ["city", "district"],
    ["city_en", "dist_en"],
]


def tier_matches(c, boundary, tiers):
    per_tier = []
    for cols in tiers:
        per_tier.append([b for b in boundary if all(c[k] is not None and c[k] == b[k] for k in cols)])
    return per_tier


def best_tier(census, boundary, tiers, id_col):
    index = defaultdict(list)
    for b in boundary:
        index[tuple(b[k] for k in tiers[-1])].append(b)
    out = []
    for c in census:
        cands = index.get(tuple(c[k] for k in tiers[-1]), []) if all(c[k] is not None for k in tiers[-1]) else []
        per_tier = tier_matches(c, cands, tiers)
        best = next((t for t, m in enumerate(per_tier, 1) if m), None)
        if best is None:
            out.append(dict(c, **{id_col: None, "area_sqm": None, "match_tier": None, "match_count": 0}))
        else:
            m = per_tier[best - 1]
            for b in m:
                out.append(dict(c, **{id_col: b[id_col], "area_sqm": b["area_sqm"], "match_tier": best, "match_count": len(m)}))
    return out


def four_join(census, boundary, tiers, id_col, out_cols):
    """The literal linkage: one left join per tier, ids and areas coalesced separately, distinct rows."""
    import itertools

    index = defaultdict(list)
    for b in boundary:
        index[tuple(b[k] for k in tiers[-1])].append(b)
    result = set()
    for c in census:
        cands = index.get(tuple(c[k] for k in tiers[-1]), []) if all(c[k] is not None for k in tiers[-1]) else []
        per_tier = [m or [None] for m in tier_matches(c, cands, tiers)]
        for combo in itertools.product(*per_tier):
            ident = next((b[id_col] for b in combo if b is not None and b[id_col] is not None), None)
            area = next((b["area_sqm"] for b in combo if b is not None and b["area_sqm"] is not None), None)
            row = dict(c, **{id_col: ident, "area_sqm": area})
            result.add(tuple(row[k] for k in out_cols))
    return result


def density(n, area):
    if n is None or area is None or area == 0:
        return None
    return float(round(n / area * 1e6))
