"""Record linkage of census rows to boundary rows by names, in tiers from strict to loose.

Every tier compares a set of equal-named columns on both sides; all compared
values must be non-null and equal. The tiers given here nest: each tier's
columns determine the loosest tier's columns (the ASCII keys are functions of
the accented names), so one equi-join on the loosest key finds every
candidate of every tier, and the tier of a pair is the strictest tier whose
columns agree. That replaces one join per tier with one join and a window
over the census row.

The window is partitioned by the census row key, not the join key, so a hot
name key shared by many census rows still spreads over many tasks, and the
join itself stays free for adaptive skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Tiers:
    """Columns compared at each tier, strictest first; the last tier is the join key."""

    levels: tuple[tuple[str, ...], ...]

    @property
    def join_key(self) -> tuple[str, ...]:
        return self.levels[-1]

    @property
    def columns(self) -> tuple[str, ...]:
        seen: list[str] = []
        for level in self.levels:
            for c in level:
                if c not in seen:
                    seen.append(c)
        return tuple(seen)


WARD_TIERS = Tiers(
    (
        ("city", "district", "ward", "dist_title", "ward_title"),
        ("city_en", "dist_en", "ward_en", "dist_title_en", "ward_title_en"),
        ("city", "district", "ward"),
        ("city_en", "dist_en", "ward_en"),
    )
)

DISTRICT_TIERS = Tiers(
    (
        ("city", "district", "dist_title"),
        ("city_en", "dist_en", "dist_title_en"),
        ("city", "district"),
        ("city_en", "dist_en"),
    )
)

_HIT = "_b_hit"


def _b(c: str) -> str:
    return f"_b_{c}"


def candidate_pairs(
    census: DataFrame,
    boundary: DataFrame,
    tiers: Tiers,
    id_col: str,
    area_col: str = "area_sqm",
) -> DataFrame:
    """Census rows left-joined to every boundary row that matches at any tier.

    Adds the boundary's `id_col` and `area_col`, one boolean `_tier{t}` per
    tier and `_tier`, the strictest matching tier (null when nothing matches).
    """
    right = boundary.select(
        *[F.col(c).alias(_b(c)) for c in tiers.columns],
        F.col(id_col).alias(_b(id_col)),
        F.col(area_col).alias(_b(area_col)),
        F.lit(True).alias(_HIT),
    )
    cond = None
    for c in tiers.join_key:
        eq = census[c] == right[_b(c)]
        cond = eq if cond is None else cond & eq
    pairs = census.join(right, cond, "left")

    flags = []
    n = len(tiers.levels)
    for t, level in enumerate(tiers.levels, start=1):
        if t == n:
            flag = F.coalesce(F.col(_HIT), F.lit(False))
        else:
            flag = F.lit(True)
            for c in level:
                flag = flag & F.coalesce(F.col(c) == F.col(_b(c)), F.lit(False))
            flag = flag & F.coalesce(F.col(_HIT), F.lit(False))
        flags.append(flag.alias(f"_tier{t}"))
    tier = None
    for t in range(n, 0, -1):
        tier = F.when(F.col(f"_tier{t}"), F.lit(t)) if tier is None else F.when(F.col(f"_tier{t}"), F.lit(t)).otherwise(tier)
    out = pairs.select(
        *[census[c] for c in census.columns],
        F.col(_b(id_col)).alias(id_col),
        F.col(_b(area_col)).alias(area_col),
        *flags,
    )
    return out.withColumn("_tier", tier.cast("int"))


def link_best_tier(
    census: DataFrame,
    boundary: DataFrame,
    tiers: Tiers,
    row_key: Sequence[str],
    id_col: str,
    area_col: str = "area_sqm",
) -> DataFrame:
    """Each census row with all boundary candidates at its best tier.

    One output row per (census row, candidate), or one row with null id, area
    and tier when nothing matches. Adds `match_tier` (int) and `match_count`
    (number of candidates, 0 when none). `row_key` must identify census rows.
    """
    pairs = candidate_pairs(census, boundary, tiers, id_col, area_col)
    w = Window.partitionBy(*row_key)
    best = pairs.withColumn("_best", F.min("_tier").over(w))
    kept = best.filter(F.col("_tier").isNull() | (F.col("_tier") == F.col("_best")))
    counted = kept.withColumn("match_count", F.count("_tier").over(w))
    return counted.select(
        *census.columns,
        id_col,
        area_col,
        F.col("_tier").alias("match_tier"),
        "match_count",
    )


def link_first_non_null(
    census: DataFrame,
    boundary: DataFrame,
    tiers: Tiers,
    row_key: Sequence[str],
    id_col: str,
    area_col: str = "area_sqm",
) -> DataFrame:
    """The linkage of one left join per tier with id and area each taken from the first tier that has one.

    For each census row, every combination of one matching boundary row per
    tier (a tier without matches giving a null row) yields id = the first
    non-null id in tier order and area = the first non-null area in tier
    order, taken separately. This returns the distinct (id, area) outcomes
    per census row without enumerating the combinations:

    * a best-tier candidate with an area gives (its id, its area);
    * a best-tier candidate without an area takes an area from a later tier
      t whenever every tier strictly between could supply a null-area row
      (it is empty or has one), and a null area when all later tiers can;
    * a census row with no candidate gives one row with null id and area.

    One join and one window over the census row: each candidate pair emits
    its outcomes as an array that is exploded, so the join is not repeated.
    Output: census columns plus `id_col` and `area_col`; rows may repeat and
    callers take distinct rows over the columns they publish.
    """
    n = len(tiers.levels)
    pairs = candidate_pairs(census, boundary, tiers, id_col, area_col)
    w = Window.partitionBy(*row_key)
    area = F.col(area_col)
    area_null = area.isNull()
    best = F.col("_best")

    stats = [F.min("_tier").over(w).alias("_best")]
    for t in range(2, n + 1):
        flag = F.col(f"_tier{t}")
        stats.append(F.sum(F.when(flag, 1).otherwise(0)).over(w).alias(f"_cnt{t}"))
        stats.append(F.sum(F.when(flag & area_null, 1).otherwise(0)).over(w).alias(f"_nul{t}"))
    p = pairs.select("*", *stats)

    def passable(u: int) -> Column:
        return (F.col(f"_cnt{u}") == 0) | (F.col(f"_nul{u}") > 0)

    def reach(t: int) -> Column:
        """A later tier t (t = n + 1: no tier) is reachable from a null-area best candidate."""
        cond = best < F.lit(t)
        for u in range(2, t):
            cond = cond & ((F.lit(u) <= best) | passable(u))
        return cond

    later = None
    for t in range(2, n + 1):
        cond = F.col(f"_tier{t}") & reach(t)
        later = cond if later is None else later | cond
    # Areas a null-area best candidate of this census row can take (bounded by its candidates).
    p = p.withColumn("_later_areas", F.collect_set(F.when(~area_null & later, area)).over(w))

    outcome = T.StructType([T.StructField("id", T.StringType()), T.StructField("area", T.DoubleType())])

    def one(i: Column, a: Column) -> Column:
        return F.array(F.struct(i.cast("string").alias("id"), a.cast("double").alias("area")))

    borrowed = F.transform(F.col("_later_areas"), lambda a: F.struct(F.col(id_col).cast("string").alias("id"), a.alias("area")))
    with_null = F.when(reach(n + 1), F.concat(borrowed, one(F.col(id_col), F.lit(None)))).otherwise(borrowed)
    is_best = F.col("_tier") == best
    outcomes = (
        F.when(best.isNull(), one(F.lit(None), F.lit(None)))
        .when(is_best & ~area_null, one(F.col(id_col), area))
        .when(is_best & area_null, with_null)
        .otherwise(F.array().cast(T.ArrayType(outcome)))
    )
    exploded = p.select(*census.columns, F.explode(outcomes).alias("_o"))
    return exploded.select(*census.columns, F.col("_o.id").alias(id_col), F.col("_o.area").alias(area_col))


def density(count: str | Column, area: str | Column) -> Column:
    """People (or units) per km²: count / area_m² × 1e6, rounded half to even.

    Null when either input is null or the area is 0.
    """
    n = F.col(count) if isinstance(count, str) else count
    a = F.col(area) if isinstance(area, str) else area
    ratio = F.when(a != F.lit(0.0), n.cast("double") / a)
    return F.rint(ratio * F.lit(1e6))
