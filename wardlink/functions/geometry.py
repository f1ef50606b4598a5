"""Polygon geometry as Spark Column expressions.

A geometry value is `struct<srid:int, polygons:array<array<array<struct<x:double,y:double>>>>>`:
polygons, then rings (ring 0 the shell, later rings holes), then vertices,
`x` being longitude or easting. Everything here is built from Spark's
higher-order array functions, so the maths stays in the JVM and works per
row with no shuffle. Only vertices move under a reprojection; edges are not
densified.

Projection formulas: Snyder, *Map Projections: A Working Manual* (1987) for
the cylindrical equal-area projection (EPSG:6933) and its authalic latitude;
Karney, *Transverse Mercator with an accuracy of a few nanometers* (2011) for
the inverse transverse Mercator (UTM) series.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlink.functions._memo import reuse_columns

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType(
    [
        T.StructField("srid", T.IntegerType()),
        T.StructField("polygons", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
    ]
)
GEOMETRY_DDL = "struct<srid:int,polygons:array<array<array<struct<x:double,y:double>>>>>"

WGS84 = 4326
EQUAL_AREA = 6933

# WGS84 ellipsoid.
A = 6378137.0
FLAT = 1.0 / 298.257223563
E2 = FLAT * (2.0 - FLAT)
E = math.sqrt(E2)

# EPSG:6933 (cylindrical equal-area, standard parallels at 30 degrees).
_SIN30 = math.sin(math.radians(30.0))
K_EQUAL_AREA = math.cos(math.radians(30.0)) / math.sqrt(1.0 - E2 * _SIN30 * _SIN30)


def _q(sin_phi: float) -> float:
    return (1.0 - E2) * (sin_phi / (1.0 - E2 * sin_phi * sin_phi) + math.atanh(E * sin_phi) / E)


Q_POLE = _q(1.0)

# Authalic latitude -> geodetic latitude series coefficients.
_AUTH_1 = E2 / 3.0 + 31.0 * E2**2 / 180.0 + 517.0 * E2**3 / 5040.0
_AUTH_2 = 23.0 * E2**2 / 360.0 + 251.0 * E2**3 / 3780.0
_AUTH_3 = 761.0 * E2**3 / 45360.0

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_vertices(geom: ColumnOrName, fn: Callable[[Column], Column], srid: int | Column | None = None) -> Column:
    """Apply `fn` (vertex struct -> vertex struct) to every vertex, keeping structure.

    Null geometry stays null. `srid` sets the output SRID when given.
    """
    g = _col(geom)
    polys = F.transform(
        g["polygons"],
        lambda poly: F.transform(poly, lambda ring: F.transform(ring, fn)),
    )
    out = g.withField("polygons", polys)
    if srid is not None:
        out = out.withField("srid", srid if isinstance(srid, Column) else F.lit(srid).cast("int"))
    return F.when(g.isNull(), F.lit(None).cast(GEOMETRY)).otherwise(out)


def set_srid(geom: ColumnOrName, srid: int | None) -> Column:
    """Declare the coordinate system without moving any vertex."""
    g = _col(geom)
    return F.when(g.isNull(), F.lit(None).cast(GEOMETRY)).otherwise(g.withField("srid", F.lit(srid).cast("int")))


def _vertex(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def lonlat_to_equal_area_xy(v: Column) -> Column:
    """One (lon, lat) vertex in degrees to EPSG:6933 metres."""
    lam = F.radians(v["x"])
    s = F.sin(F.radians(v["y"]))
    q = F.lit(1.0 - E2) * (s / (F.lit(1.0) - F.lit(E2) * s * s) + F.atanh(F.lit(E) * s) / F.lit(E))
    return _vertex(F.lit(A * K_EQUAL_AREA) * lam, F.lit(A / (2.0 * K_EQUAL_AREA)) * q)


def _authalic_start(v: Column) -> Column:
    """Stage 1 of the inverse: longitude, target q and the series start for latitude."""
    lon = F.degrees(v["x"] / F.lit(A * K_EQUAL_AREA))
    q_target = F.lit(2.0 * K_EQUAL_AREA / A) * v["y"]
    ratio = q_target / F.lit(Q_POLE)
    beta = F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    phi = (
        beta
        + F.lit(_AUTH_1) * F.sin(F.lit(2.0) * beta)
        + F.lit(_AUTH_2) * F.sin(F.lit(4.0) * beta)
        + F.lit(_AUTH_3) * F.sin(F.lit(6.0) * beta)
    )
    return F.struct(lon.alias("lon"), phi.alias("phi"), q_target.alias("q"))


def _authalic_newton(s: Column) -> Column:
    """Stage 2: one Newton step on q(phi) = q_target, which brings the series to full precision."""
    phi = s["phi"]
    sin_phi = F.sin(phi)
    cos_phi = F.cos(phi)
    one_m = F.lit(1.0) - F.lit(E2) * sin_phi * sin_phi
    q_phi = F.lit(1.0 - E2) * (sin_phi / one_m + F.atanh(F.lit(E) * sin_phi) / F.lit(E))
    step = one_m * one_m / (F.lit(2.0) * cos_phi) * (s["q"] - q_phi) / F.lit(1.0 - E2)
    refined = F.when(F.abs(cos_phi) > F.lit(1e-12), phi + step).otherwise(phi)
    return _vertex(s["lon"], F.degrees(refined))


def equal_area_xy_to_lonlat(v: Column) -> Column:
    """One EPSG:6933 vertex in metres back to (lon, lat) in degrees.

    Latitude starts from the authalic-latitude series in e² and takes one
    Newton step on q(lat) = 2 k y / a, which makes it the exact inverse to
    double precision.
    """
    return _authalic_newton(_authalic_start(v))


def _map_rings(geom: ColumnOrName, ring_fn: Callable[[Column], Column], srid: int) -> Column:
    g = _col(geom)
    polys = F.transform(g["polygons"], lambda poly: F.transform(poly, ring_fn))
    out = F.struct(F.lit(srid).cast("int").alias("srid"), polys.alias("polygons"))
    return F.when(g.isNull(), F.lit(None).cast(GEOMETRY)).otherwise(out)


@reuse_columns
def to_equal_area(geom: ColumnOrName) -> Column:
    """Reproject WGS84 longitude/latitude to EPSG:6933 (metres)."""
    return map_vertices(geom, lonlat_to_equal_area_xy, EQUAL_AREA)


@reuse_columns
def from_equal_area(geom: ColumnOrName) -> Column:
    """Reproject EPSG:6933 back to WGS84 longitude/latitude (exact inverse of `to_equal_area`)."""
    return _map_rings(geom, lambda ring: F.transform(F.transform(ring, _authalic_start), _authalic_newton), WGS84)


def _utm_constants(scale: float) -> dict[str, float]:
    n = FLAT / (2.0 - FLAT)
    big_a = A / (1.0 + n) * (1.0 + n * n / 4.0 + n**4 / 64.0)
    beta = (
        n / 2.0 - 2.0 * n * n / 3.0 + 37.0 * n**3 / 96.0,
        n * n / 48.0 + n**3 / 15.0,
        17.0 * n**3 / 480.0,
    )
    delta = (
        2.0 * n - 2.0 * n * n / 3.0 - 2.0 * n**3,
        7.0 * n * n / 3.0 - 8.0 * n**3 / 5.0,
        56.0 * n**3 / 15.0,
    )
    return {"kA": scale * big_a, "beta": beta, "delta": delta}


@reuse_columns
def utm_to_lonlat(
    geom: ColumnOrName,
    zone: int = 48,
    north: bool = True,
    scale: float = 0.9996,
    false_easting: float = 500000.0,
) -> Column:
    """Reproject UTM (WGS84, given zone) easting/northing to longitude/latitude.

    Uses the inverse Krüger series to third order in the third flattening,
    accurate to well under a millimetre inside a zone. Intermediate values are
    bound once per vertex by staging the transforms.
    """
    k = _utm_constants(scale)
    lon0 = math.radians(zone * 6.0 - 183.0)
    false_northing = 0.0 if north else 10000000.0
    b1, b2, b3 = k["beta"]
    d1, d2, d3 = k["delta"]

    def stage1(v: Column) -> Column:
        xi = (v["y"] - F.lit(false_northing)) / F.lit(k["kA"])
        eta = (v["x"] - F.lit(false_easting)) / F.lit(k["kA"])
        return F.struct(xi.alias("xi"), eta.alias("eta"))

    def stage2(s: Column) -> Column:
        xi, eta = s["xi"], s["eta"]
        xp = xi
        ep = eta
        for j, b in ((1, b1), (2, b2), (3, b3)):
            xp = xp - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
            ep = ep - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        return F.struct(xp.alias("xi"), ep.alias("eta"))

    def stage3(s: Column) -> Column:
        chi = F.asin(F.sin(s["xi"]) / F.cosh(s["eta"]))
        return F.struct(chi.alias("chi"), s["xi"].alias("xi"), s["eta"].alias("eta"))

    def stage4(s: Column) -> Column:
        chi = s["chi"]
        phi = chi + F.lit(d1) * F.sin(F.lit(2.0) * chi) + F.lit(d2) * F.sin(F.lit(4.0) * chi) + F.lit(d3) * F.sin(F.lit(6.0) * chi)
        lam = F.lit(lon0) + F.atan2(F.sinh(s["eta"]), F.cos(s["xi"]))
        return _vertex(F.degrees(lam), F.degrees(phi))

    g = _col(geom)

    def ring_fn(ring: Column) -> Column:
        return F.transform(F.transform(F.transform(F.transform(ring, stage1), stage2), stage3), stage4)

    return _map_rings(g, ring_fn, WGS84)


def ring_signed_area(ring: Column) -> Column:
    """Signed shoelace area of one ring, in one pass over its vertices.

    The accumulator carries the previous vertex, relative to the ring's first
    vertex (projected coordinates are about 1e7 m, so this keeps the cross
    products small); the closing edge back to the first vertex adds nothing.
    No intermediate array is built.
    """
    first = F.get(ring, 0)
    init = F.struct(
        F.lit(0.0).alias("s"),
        F.lit(0.0).alias("px"),
        F.lit(0.0).alias("py"),
        first["x"].alias("x0"),
        first["y"].alias("y0"),
    )

    def step(acc: Column, v: Column) -> Column:
        x = v["x"] - acc["x0"]
        y = v["y"] - acc["y0"]
        return F.struct(
            (acc["s"] + acc["px"] * y - x * acc["py"]).alias("s"),
            x.alias("px"),
            y.alias("py"),
            acc["x0"].alias("x0"),
            acc["y0"].alias("y0"),
        )

    return F.aggregate(ring, init, step, lambda acc: acc["s"] / F.lit(2.0))


def polygon_area(poly: Column) -> Column:
    """Shell area minus hole areas, whatever the winding of each ring."""
    signed = F.transform(
        poly,
        lambda ring, i: F.when(i == 0, F.abs(ring_signed_area(ring))).otherwise(-F.abs(ring_signed_area(ring))),
    )
    return F.aggregate(signed, F.lit(0.0), lambda acc, a: acc + a)


@reuse_columns
def planar_area(geom: ColumnOrName) -> Column:
    """Area in the units of the coordinates squared, summed over polygons.

    Null geometry gives null; a geometry with no polygons gives 0.
    """
    g = _col(geom)
    return F.aggregate(F.transform(g["polygons"], polygon_area), F.lit(0.0), lambda acc, a: acc + a)


@reuse_columns
def area_sqm(geom: ColumnOrName) -> Column:
    """Area in square metres of a WGS84 geometry, measured on EPSG:6933."""
    return planar_area(to_equal_area(geom))


def _vertices(geom: ColumnOrName) -> Column:
    return F.flatten(F.flatten(_col(geom)["polygons"]))


@reuse_columns
def bbox(geom: ColumnOrName) -> Column:
    """Struct(min_x, min_y, max_x, max_y) over all vertices, holes included; null if none."""
    vs = _vertices(geom)
    xs = F.transform(vs, lambda v: v["x"])
    ys = F.transform(vs, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


def _ring_sums(ring: Column) -> Column:
    """Struct(s: struct(c, cx, cy), x0, y0): shoelace sums of one ring relative to its first vertex.

    One pass with the previous vertex in the accumulator; c is twice the
    signed area, cx and cy six times the first moments (relative to x0, y0).
    """
    first = F.get(ring, 0)
    init = F.struct(
        F.lit(0.0).alias("c"),
        F.lit(0.0).alias("cx"),
        F.lit(0.0).alias("cy"),
        F.lit(0.0).alias("px"),
        F.lit(0.0).alias("py"),
        first["x"].alias("x0"),
        first["y"].alias("y0"),
    )

    def step(acc: Column, v: Column) -> Column:
        x = v["x"] - acc["x0"]
        y = v["y"] - acc["y0"]
        cross = acc["px"] * y - x * acc["py"]
        return F.struct(
            (acc["c"] + cross).alias("c"),
            (acc["cx"] + (acc["px"] + x) * cross).alias("cx"),
            (acc["cy"] + (acc["py"] + y) * cross).alias("cy"),
            x.alias("px"),
            y.alias("py"),
            acc["x0"].alias("x0"),
            acc["y0"].alias("y0"),
        )

    def finish(acc: Column) -> Column:
        return F.struct(
            F.struct(acc["c"].alias("c"), acc["cx"].alias("cx"), acc["cy"].alias("cy")).alias("s"),
            acc["x0"].alias("x0"),
            acc["y0"].alias("y0"),
        )

    return F.aggregate(ring, init, step, finish)


@reuse_columns
def centroid(geom: ColumnOrName) -> Column:
    """Area centroid struct(x, y) of the plane region covered by the geometry.

    Shells add their area and holes remove theirs whatever the winding; parts
    weigh by area. Null geometry, no polygons or zero net area give nulls.
    Each ring's sums are materialised once (one higher-order stage per step)
    and then weighted, so no sum is evaluated twice.
    """
    g = _col(geom)
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def weighted(m: Column, i: Column) -> Column:
        area = m["s"]["c"] / F.lit(2.0)
        sign = F.when(area < 0, F.lit(-1.0)).otherwise(F.lit(1.0)) * F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        mx = m["s"]["cx"] / F.lit(6.0) + m["x0"] * area
        my = m["s"]["cy"] / F.lit(6.0) + m["y0"] * area
        return F.struct((area * sign).alias("a"), (mx * sign).alias("mx"), (my * sign).alias("my"))

    def add(acc: Column, m: Column) -> Column:
        return F.struct(
            (acc["a"] + m["a"]).alias("a"), (acc["mx"] + m["mx"]).alias("mx"), (acc["my"] + m["my"]).alias("my")
        )

    sums = F.transform(g["polygons"], lambda poly: F.transform(poly, _ring_sums))
    parts = F.flatten(F.transform(sums, lambda rings: F.transform(rings, weighted)))
    tot = F.aggregate(parts, zero, add)
    return F.transform(F.array(tot), lambda t: F.struct(
        F.when(t["a"] != F.lit(0.0), t["mx"] / t["a"]).alias("x"),
        F.when(t["a"] != F.lit(0.0), t["my"] / t["a"]).alias("y"),
    ))[0]


def _finite(v: Column) -> Column:
    bad = F.isnan(v["x"]) | F.isnan(v["y"]) | (F.abs(v["x"]) == F.lit(math.inf)) | (F.abs(v["y"]) == F.lit(math.inf))
    return ~F.coalesce(bad, F.lit(False))


@reuse_columns
def validity(geom: ColumnOrName) -> Column:
    """Struct of problem counts for one geometry.

    Fields: is_null, is_empty, short_rings, open_rings, bad_rings, zero_area.
    A geometry is empty when it has no polygon or a polygon without rings;
    short rings have under four vertices; open rings end on another vertex than
    they start; bad rings hold a NaN or infinite coordinate; zero area means
    every shell (at least one) has planar area 0 in its own coordinates.
    """
    g = _col(geom)
    polys = g["polygons"]
    rings = F.flatten(polys)
    is_null = g.isNull() | polys.isNull()
    is_empty = (F.size(polys) == 0) | F.exists(polys, lambda p: F.size(p) == 0)
    short = F.size(F.filter(rings, lambda r: F.size(r) < 4))
    open_ = F.size(F.filter(rings, lambda r: (F.size(r) > 0) & ~F.get(r, F.size(r) - 1).eqNullSafe(F.get(r, 0))))
    bad = F.size(F.filter(rings, lambda r: F.exists(r, lambda v: ~_finite(v))))
    shells = F.filter(polys, lambda p: F.size(p) > 0)
    zero = (F.size(shells) > 0) & F.forall(shells, lambda p: ring_signed_area(F.get(p, 0)) == F.lit(0.0))
    return F.struct(
        is_null.alias("is_null"),
        F.when(is_null, F.lit(False)).otherwise(is_empty).alias("is_empty"),
        F.when(is_null, F.lit(0)).otherwise(short).alias("short_rings"),
        F.when(is_null, F.lit(0)).otherwise(open_).alias("open_rings"),
        F.when(is_null, F.lit(0)).otherwise(bad).alias("bad_rings"),
        F.when(is_null, F.lit(False)).otherwise(F.coalesce(zero, F.lit(False))).alias("zero_area"),
    )
