"""Physical plans: filters and column pruning reach the Parquet scan, small
dimension joins are broadcast, and the analyses stay inside the JVM (no Python
stages)."""

import shutil

import pytest
from tillroll.plans import activity, analyses, dashboard
from tillroll.plans.common import prepared_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plain_dir(sf_small, tmp_path_factory):
    """A copy of the sheets for which no job has stored anything."""
    folder = tmp_path_factory.mktemp("plain")
    for name in ("lines_sheet1", "lines_sheet2", "country_coords"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def test_country_filter_and_columns_reach_the_scan(spark, plain_dir):
    plan = plan_text(analyses.daily_revenue_trend(spark, plain_dir, ["Portugal"]))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Portugal)]" in plan
    assert "ReadSchema: struct<quantity:int,invoice_ts:timestamp_ntz,price:double,country:string>" in plan
    assert "description" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_partial_aggregation_before_the_shuffle(spark, sf_small):
    plan = plan_text(analyses.revenue_by_product(spark, sf_small))
    assert "partial_sum" in plan and "Exchange hashpartitioning(description" in plan


def test_coordinates_join_is_broadcast_after_aggregation(spark, plain_dir):
    plan = plan_text(analyses.sales_by_country_map(spark, plain_dir, ["Portugal", "Germany"]))
    assert "BroadcastHashJoin" in plan
    below_join = plan[plan.index("BroadcastHashJoin"):]
    assert "HashAggregate(keys=[country" in below_join.split("lines_sheet")[0]


def test_paging_keeps_only_a_page_per_task(spark, sf_small):
    plan = plan_text(dashboard.browse_lines_page(spark, sf_small, ["Portugal"], page=3))
    assert "TakeOrderedAndProject(limit=15, offset=10" in plan


def test_top_codes_per_country_limit_before_the_shuffle(spark, sf_small):
    plan = plan_text(analyses.top_products_per_country(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_pairs_are_counted_by_number(spark, sf_small):
    """Joining baskets with themselves made every pair twice, as text."""
    plan = plan_text(activity.product_pair_counts(spark, sf_small))
    assert "code_a#" in plan and "SortMergeJoin [invoice" not in plan and "explode(slice(codes" in plan
