"""Check every job with an exact result against its SQL specification, using edge-case data."""

import re

import pytest

from orderloom.jobs import batch_jobs
from orderloom.operators.groups import MAX_GROUP_ROWS_SETTING
from orderloom.plans.storage import MARTS
from orderloom.plans.views import GENERATIONS
from orderloom.session import session_settings
from tests.support.comparison import SPECIFICATIONS, assert_matches_sql, physical_plan

JOBS = batch_jobs()
UNSCALABLE_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.mark.parametrize("name", sorted(JOBS.keys() & SPECIFICATIONS.keys()))
def test_job_matches_its_specification(spark, awkward_dir, name):
    result = JOBS[name](spark, awkward_dir)
    assert assert_matches_sql(result, SPECIFICATIONS[name], awkward_dir) > 0
    assert not UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(result))


@pytest.mark.parametrize("generation", GENERATIONS.values())
def test_mart_plans_contain_no_unscalable_operators(spark, awkward_dir, generation):
    views = generation.read(spark, awkward_dir)
    for mart in MARTS:
        df = getattr(views, mart)
        assert any(awkward_dir in path for path in df.inputFiles())
        assert not UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(df)), mart


def test_only_approximate_and_ml_jobs_lack_a_specification():
    assert JOBS.keys() - SPECIFICATIONS.keys() == {
        "approx_active_buyers",
        "approx_category_buyer_overlap",
        "approx_order_value_quantiles",
        "customer_segments",
        "member_fuzzy_matching",
        "product_recommendations",
        "refund_risk_model",
        "sku_demand_forecast",
    }


@pytest.mark.parametrize(
    "name",
    [
        "legacy_kit_allocation",
        "legacy_kit_properties",
        "loyalty_box_properties",
        "storefront_lines_conformed",
        "loyalty_box_purchases",
    ],
)
def test_job_matches_specification_with_oversized_groups(spark, awkward_dir, name):
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: "12"}):
        result = JOBS[name](spark, awkward_dir)
    assert any("orderloom-groups" in path for path in result.inputFiles())
    assert_matches_sql(result, SPECIFICATIONS[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "warehouse_build",
        "source_integrity_report",
        "monthly_revenue_rollup",
        "daily_net_cash",
        "member_lifetime_value",
        "sku_pair_affinity",
        "sponsor_tree_levels",
        "downline_volume",
        "member_identity_clusters",
    ],
)
def test_job_handles_empty_sources(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), SPECIFICATIONS[name], empty_dir)
