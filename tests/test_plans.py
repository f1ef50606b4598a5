"""Physical plan checks: the core jobs stay in the JVM and never funnel a table into one task."""

import re

import pytest

from wardlink.plans import analytics as A
from wardlink.plans import boundaries as B
from wardlink.plans import census as C
from wardlink.plans import quality as Q
from wardlink.plans import releases as R

CORE = {
    "clean_base_districts": B.clean_base_districts,
    "ward_boundaries_release": B.ward_boundaries_job,
    "measure_ward_area": B.measure_ward_area,
    "project_equal_area": B.project_equal_area,
    "flatten_population_report": C.flatten_population_report,
    "normalize_census_wards": C.normalize_census_wards,
    "match_census_wards": R.match_census_wards,
    "ward_population_release": R.ward_population_release,
    "district_youth_release": R.district_youth_release,
    "ward_household_release": R.ward_household_release,
    "ward_density_rank": A.ward_density_rank,
    "density_quantiles_approx": A.density_quantiles_approx,
    "district_population_rollup": A.district_population_rollup,
    "subtotal_consistency": Q.subtotal_consistency,
    "geometry_validity": Q.geometry_validity,
    "boundary_centroid": Q.boundary_centroid,
}


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CORE))
def test_core_plan_stays_in_jvm_and_partitioned(spark, sf001, name):
    plan = executed_plan(CORE[name](spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert python_node not in plan, f"{name} evaluates Python: {python_node}"
    for all_pairs in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert all_pairs not in plan, f"{name} pairs every row with every row"
    assert "SinglePartition" not in plan, f"{name} moves a whole table into one task"


def test_rank_is_limited_before_the_shuffle(spark, sf001):
    plan = executed_plan(A.ward_density_rank(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2, "the top-10 filter should run per partition before the shuffle"


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = executed_plan(B.district_boundaries_job(spark, sf001))
    schemas = re.findall(r"base_districts\.parquet\], PartitionFilters: \[[^\]]*\], PushedFilters: \[([^\]]*)\], ReadSchema: struct<([^>]*(?:<[^>]*>)*[^>]*)>", plan)
    assert schemas, plan[:2000]
    for pushed, schema in schemas:
        assert "varname_2" not in schema and "engtype_2" not in schema, "unused columns are read"
    assert any("name_1" in pushed for pushed, _ in schemas), "the region filter should reach the scan"


def test_group_numbers_only_order_partition_counts_globally(spark, sf001):
    df = C.census_group_ids(spark, sf001)
    plan = executed_plan(df)
    # The only global ordering is over the per-partition counts (one row per partition).
    for m in re.finditer(r"Exchange SinglePartition", plan):
        window_above = plan.rfind("Window [sum(_n", 0, m.start())
        assert window_above != -1
