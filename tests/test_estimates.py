"""Recovered figures and young people by ward against plain versions."""

from collections import defaultdict

import pytest

from tests.helpers import assert_same_rows, read_rows, spark_rows
from wardlink.plans import census as C
from wardlink.plans import estimates, releases

KEY = ("source_file", "sheet", "row_no")


def plain_recovery(row, bands):
    """The row's figures after filling in, worked out one blank at a time."""
    row = dict(row)
    urban, rural = bands
    for total, parts in bands.items():
        values = [row[c] for c in parts]
        if parts and row[total] is None and None not in values and sum(values) >= 0:
            row[total] = sum(values)
    blank = [c for c in ("total", urban, rural) if row[c] is None]
    if len(blank) == 1:
        value = row[urban] + row[rural] if blank == ["total"] else row["total"] - (row[urban] if blank == [rural] else row[rural])
        if value >= 0:
            row[blank[0]] = value
    for total, parts in bands.items():
        blank = [c for c in parts if row[c] is None]
        if row[total] is not None and len(blank) == 1:
            value = row[total] - sum(row[c] for c in parts if c != blank[0])
            if value >= 0:
                row[blank[0]] = value
    return row


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_figures(spark, data_root, tmp_path, folder):
    path, target = f"{data_root}/{folder}", str(tmp_path / "reports")
    expected, whole = [], {}
    for report, bands in estimates.REPORT_BANDS.items():
        given = {tuple(r[c] for c in KEY): r for r in read_rows(path, f"census_{report}")}
        whole[report] = {key: plain_recovery(r, bands) for key, r in given.items()}
        for key, row in whole[report].items():
            expected += [dict(zip(KEY, key), report=report, measure=c, value=v) for c, v in row.items() if v != given[key][c]]
    found = spark_rows(estimates.recover_blank_figures(spark, path, target))
    assert {r["report"] for r in found} == set(whole)
    assert_same_rows(found, expected, ["report", *KEY, "measure", "value"])
    for report, rows in whole.items():
        columns = [c for c in next(iter(rows.values())) if c != "file_time"]
        assert_same_rows(read_rows(target, f"census_{report}"), rows.values(), columns)
    # The written tables serve every other job.
    assert releases.ward_population_release(spark, path).columns == releases.WARD_POPULATION_COLUMNS
    assert C.flatten_population_report(spark, target).count() == C.flatten_population_report(spark, path).count()


def test_recovery_keeps_contradictions_and_impossible_figures(spark):
    # Figures made up for the test.
    rows = [
        ("f", "s", 1, 10, 3, None), ("f", "s", 2, 3, 10, None), ("f", "s", 3, 1, 1, 1), ("f", "s", 4, None, None, 2),
        ("f", "s", 5, None, 0, 0), ("f", "s", 5, None, 0, 0), ("f", "s", 6, None, None, None),
    ]
    table = spark.createDataFrame(rows, "source_file string, sheet string, row_no long, total long, urban long, rural long")
    found = spark_rows(estimates.recover_figures(table, {"urban": [], "rural": []}))
    assert {r["row_no"]: (r["total"], r["urban"], r["rural"]) for r in found} == {
        1: (10, 3, 7), 2: (3, 10, None), 3: (1, 1, 1), 4: (None, None, 2), 5: (0, 0, 0), 6: (None, None, None)
    }
    assert len(found) == 6
    assert {r["row_no"]: r["recovered"] for r in found if r["recovered"]} == {1: [{"measure": "rural", "value": 7}], 5: [{"measure": "total", "value": 0}]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_youth_by_ward(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    ages = {tuple(r[c] for c in KEY): r for r in spark_rows(C.flatten_age_report(spark, path))}
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for r in spark_rows(C.normalize_census_districts(spark, path)):
        bands = ages[tuple(r[c] for c in KEY)]
        for k, prefix in enumerate("ur"):
            values = [bands[f"{prefix}_age{b}"] or 0 for b in C.AGE_BANDS]
            group = sums[r["city"], r["district"], r["dist_title"]]
            group[2 * k] += sum(values[3:7])
            group[2 * k + 1] += sum(values)
    expected = []
    for r in spark_rows(releases.ward_population_release(spark, path)):
        key, youth = (r["city"], r["district"], r["dist_title"]), 0.0
        group = sums[key] if None not in key and key in sums else [0, 0, 0, 0]
        for k, count in enumerate((r["urban"], r["rural"])):
            if youth is None or count == 0:
                continue
            youth = None if count is None or not group[2 * k + 1] else youth + count * group[2 * k] / group[2 * k + 1]
        r["youth"] = youth
        r["youth_density"] = None if youth is None or not r["area_sqm"] else youth / r["area_sqm"] * 1e6
        expected.append(r)
    found = spark_rows(estimates.ward_youth_estimate(spark, path))
    assert_same_rows(found, expected, list(found[0]), digits=3)
    known = [r for r in found if r["youth"] is not None]
    assert len(known) > 100 and all(r["youth"] <= r["urban"] + r["rural"] + 1e-6 for r in known)
