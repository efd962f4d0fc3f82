"""Stored lines and totals: read where they exist, equal to the sheets, skipping what a query doesn't need."""

import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import same_rows, spark_rows
from tillroll.plans import analyses, dashboard, line_store, prepare
from tillroll.plans.common import prepared_lines

TABLES = ("lines_sheet1", "lines_sheet2", "country_coords", "line_feed")
VIEWS = [analyses.daily_revenue_trend, analyses.product_year_quantity, analyses.top_selling_products, analyses.sales_by_country_map]


def copied(source, target, tables=TABLES):
    for name in tables:
        shutil.copyfile(f"{source}/{name}.parquet", target / f"{name}.parquet")
    return str(target)


@pytest.fixture
def own_dir(sf_small, tmp_path):
    return copied(sf_small, tmp_path)


def scanned_rows(df):
    """Rows that the table scans of a query gave out, after skipped partitions, row groups and pages."""
    df.collect()
    plan, total = df._jdf.queryExecution().executedPlan(), 0
    stack = [plan]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return total


def test_analyses_read_the_stored_lines_and_skip_the_rest(spark, sf_mid, tmp_path, monkeypatch):
    monkeypatch.setattr(line_store, "GROUP_ROWS", 2000)
    folder = copied(sf_mid, tmp_path, TABLES[:3])
    before = spark_rows(prepared_lines(spark, folder))
    trend = spark_rows(analyses.daily_revenue_trend(spark, folder, ["Spain"]))
    ranges = {"invoice_date": (date(2011, 3, 1), date(2011, 3, 31))}
    filtered = spark_rows(dashboard.filter_lines_by_columns(spark, folder, ranges))

    stored = line_store.store_sales_lines(spark, folder)
    assert sum(r["lines"] for r in stored.collect()) == len(before)
    assert "sheets-" in prepared_lines(spark, folder).inputFiles()[0]
    assert same_rows(spark_rows(prepared_lines(spark, folder)), before) is None

    by_country = analyses.daily_revenue_trend(spark, folder, ["Spain"])
    assert spark_rows(by_country) == trend
    assert scanned_rows(by_country) < len(before) / 4
    by_date = dashboard.filter_lines_by_columns(spark, folder, ranges)
    assert same_rows(spark_rows(by_date), filtered) is None
    in_2011 = sum(r[9].year == 2011 for r in before)
    assert scanned_rows(by_date) <= in_2011 < len(before)


def test_empty_sheets_give_empty_tables(spark, own_dir):
    for name in ("lines_sheet1", "lines_sheet2"):
        path = f"{own_dir}/{name}.parquet"
        pq.write_table(pq.read_table(path).slice(0, 0), path)
    jobs = (prepare.prepare_sales_lines, prepare.prepare_known_customer_lines, prepare.consolidate_sales_lines, line_store.store_sales_lines)
    for job in jobs:
        assert job(spark, own_dir).collect() == []
    assert analyses.daily_revenue_trend(spark, own_dir).collect() == []


def test_equal_lines_are_drawn_one_by_one(spark, tmp_path):
    from tillroll.operators.approx import sample_lines

    pq.write_table(pa.table({"invoice": ["1"] * 100_000}), tmp_path / "same.parquet")
    rows = spark.read.parquet(str(tmp_path / "same.parquet"))
    for seed in range(3):
        assert abs(sample_lines(rows, 0.01, seed).count() - 1000) < 150
