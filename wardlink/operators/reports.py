"""Operators for pivot-style report rows: de-duplication, fill-down, subtotal removal.

Report rows carry their position explicitly (`source_file`, `sheet`, `row_no`)
because a distributed table has no row order. Fill-down is done in fixed-size
row buckets so that one very large sheet is spread over many tasks: each
bucket fills within itself, and the last label of every earlier bucket is
carried in from a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlink import rules

REPORT_KEY = ("source_file", "sheet", "row_no")
SHEET_KEY = ("source_file", "sheet")

# Rows per fill-down bucket. A bucket is the unit of work for one sheet; the
# per-bucket summary that carries labels across buckets has rows/BUCKET rows.
DEFAULT_BUCKET_ROWS = 1 << 14

_BUCKET = "_fill_bucket"


def fill_down(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = SHEET_KEY,
    order_col: str = "row_no",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    dedupe: bool = True,
) -> DataFrame:
    """Carry the last non-null value of each column down its group, column by column.

    Within each group (a sheet) in `order_col` order, a null takes the last
    non-null value above it in the same column; leading nulls stay null.
    With `dedupe`, rows equal in (group_cols, order_col) are taken once (they
    are copies of one report row).

    Copies are removed first with map-side partial de-duplication, so a file
    delivered many times cannot pile its copies into one task. Each bucket holds
    at most `bucket_rows` rows, however large its sheet. The labels carried from
    bucket to bucket come from a second look at the label columns alone, which
    each task sums up to one row per bucket before anything is shuffled.
    """
    group_cols = list(group_cols)
    bucketed = df.withColumn(_BUCKET, F.floor(F.col(order_col) / F.lit(bucket_rows)))
    part = group_cols + [_BUCKET]
    rows = bucketed.dropDuplicates(part + [order_col]) if dedupe else bucketed

    in_bucket = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.select(
        *[F.col(c) for c in bucketed.columns if c not in columns],
        *[F.last(c, ignorenulls=True).over(in_bucket).alias(f"_in_{c}") for c in columns],
    )

    # Last non-null value of each column in each bucket, then the carry into
    # each bucket from all earlier buckets of the same group. Copies of a row
    # do not change a maximum, so they need not be removed here.
    last_in_bucket = bucketed.groupBy(*part).agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order_col).alias("o"), F.col(c).alias("v")))).alias(c) for c in columns]
    )
    earlier = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(
        *part, *[F.last(F.col(c)["v"], ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in columns]
    )

    joined = filled.join(carry, on=part, how="left")
    out_cols = []
    for c in df.columns:
        if c in columns:
            out_cols.append(F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(c))
        else:
            out_cols.append(F.col(c))
    return joined.select(*out_cols)


def contains_marker(c: str | Column, marker: str = rules.SUBTOTAL_MARKER) -> Column:
    """True when the text contains `marker` (exact code points, case-sensitive); null never matches."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.contains(F.lit(marker)), F.lit(False))


def drop_subtotals(df: DataFrame, test_cols: Sequence[str], marker: str = rules.SUBTOTAL_MARKER) -> DataFrame:
    """Remove rows where any listed column contains the subtotal marker; nulls are kept."""
    cond = F.lit(False)
    for c in test_cols:
        cond = cond | contains_marker(c, marker)
    return df.filter(~cond)


def flatten_report(
    df: DataFrame,
    label_cols: Sequence[str] = ("province", "district"),
    test_cols: Sequence[str] = ("province", "district"),
    marker: str = rules.SUBTOTAL_MARKER,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Pivot report rows to leaf rows: one row per report row, labels filled down, subtotals dropped.

    Labels are filled before subtotal rows are dropped, so a dropped row still
    supplies its labels to the rows below it.
    """
    filled = fill_down(df, label_cols, bucket_rows=bucket_rows)
    return drop_subtotals(filled, test_cols, marker)


def sum_bands(cols: Sequence[str]) -> Column:
    """Row-wise sum of band columns; a null band counts as 0, so all null gives 0."""
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return total
