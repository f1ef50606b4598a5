"""Jobs compared with reference SQL run by DuckDB over the same Parquet tables."""

import glob
import os

import duckdb
import pytest

from tests.helpers import assert_same_rows, spark_rows
from wardlink.plans import census as C
from wardlink.plans import quality as Q

CASES = {
    "flatten_population_report": (C.flatten_population_report, C.FLATTEN_POPULATION_SQL),
    "flatten_age_report": (C.flatten_age_report, C.FLATTEN_AGES_SQL),
    "flatten_household_report": (C.flatten_household_report, C.FLATTEN_HOUSEHOLDS_SQL),
    "title_vocabulary": (Q.title_vocabulary, Q.TITLE_VOCABULARY_SQL),
    "boundary_bbox": (Q.boundary_bbox, Q.BOUNDARY_BBOX_SQL),
    "report_row_audit": (Q.report_row_audit, Q.REPORT_ROW_AUDIT_SQL),
    "subtotal_consistency": (Q.subtotal_consistency, Q.SUBTOTAL_CONSISTENCY_SQL),
    "label_hygiene": (Q.label_hygiene, Q.LABEL_HYGIENE_SQL),
}


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(params=["sf01", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    cols = [c for c in got.columns if c != "file_time"]
    rel = duck(folder).sql(sql)
    exp = [dict(zip(rel.columns, row)) for row in rel.fetchall()]
    assert_same_rows(spark_rows(got, cols), exp, cols, digits=9)
