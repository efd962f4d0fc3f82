"""Jobs whose output is a combination of other results: each part equals the
result computed on its own."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import same_rows, spark_rows
from tillroll.plans import analyses, dashboard, report, sql


def test_dashboard_refresh_parts(spark, sf_small):
    chosen = ["Portugal", "Germany"]
    out = dashboard.dashboard_refresh(spark, sf_small, chosen).cache()
    alone = {
        "trend": analyses.daily_revenue_trend(spark, sf_small, chosen),
        "top_products": analyses.top_selling_products(spark, sf_small, chosen),
        "table": dashboard.browse_lines_page(spark, sf_small, chosen),
        "map": analyses.sales_by_country_map(spark, sf_small, chosen),
    }
    assert {r["view"] for r in out.select("view").distinct().collect()} <= set(alone)
    for view, rows in alone.items():
        part = out.filter(F.col("view") == view).select(*rows.columns)
        assert same_rows(spark_rows(part), spark_rows(rows)) is None, view


def test_selection_report_parts(spark, sf_small):
    rep = report.selection_report(spark, sf_small, ["United Kingdom"], run_date=date(2011, 12, 12)).cache()
    header = {r["item"]: r["text"] for r in rep.filter("section = 'header'").collect()}
    assert header == {"currency": "GBP", "run_date": "2011-12-12"}
    days = analyses.daily_revenue_trend(spark, sf_small, ["United Kingdom"]).filter("revenue is not null").count()
    assert rep.filter("section = 'histogram'").agg(F.sum("value")).first()[0] == days
    stats = {r["item"]: r["value"] for r in rep.filter("section = 'summary'").collect()}
    alone = report.report_summary_stats(spark, sf_small, ["United Kingdom"]).filter("column_name = 'revenue'").first()
    assert stats["revenue.median"] == alone["median"] and stats["revenue.max"] == alone["max"]


# The questions of the analysis script, each asked of the lines by itself.
QUESTIONS = [
    ("total_revenue", f"SELECT {sql.EXACT_SUM} AS revenue FROM transactions"),
    (
        "revenue_by_product",
        f"SELECT description, stock_code, {sql.EXACT_SUM} AS revenue FROM transactions "
        "GROUP BY description, stock_code ORDER BY revenue DESC NULLS LAST",
    ),
    (
        "top_countries",
        f"SELECT country, {sql.EXACT_SUM} AS revenue FROM transactions WHERE revenue >= 0 "
        "GROUP BY country ORDER BY revenue DESC NULLS LAST, country NULLS LAST LIMIT 5",
    ),
    (
        "daily_gross_revenue",
        f"SELECT invoice_date, {sql.EXACT_SUM} AS revenue FROM transactions WHERE revenue >= 0 "
        "GROUP BY invoice_date ORDER BY invoice_date",
    ),
    (
        "monthly_gross_revenue",
        f"SELECT substring(invoice_date, 1, 7) AS month, {sql.EXACT_SUM} AS revenue FROM transactions WHERE revenue >= 0 "
        "GROUP BY month ORDER BY month",
    ),
    (
        "top_customers",
        "SELECT customer_id, COUNT(customer_id) AS line_count FROM transactions WHERE customer_id IS NOT NULL "
        "GROUP BY customer_id ORDER BY line_count DESC, customer_id LIMIT 3",
    ),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sql_script_answers_equal_those_of_single_questions(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    answers = sql.sql_script_results(spark, source).collect()
    assert {a["step"] for a in answers} == set(range(1, 7))
    lines = analyses.prepared_lines(spark, source)
    for question, text in QUESTIONS:
        alone = sql.sql_query(lines, text)
        want = [r[0] for r in alone.select(F.to_json(F.struct(*alone.columns))).collect()]
        assert sorted(a["answer"] for a in answers if a["question"] == question) == sorted(want), question


def test_ad_hoc_sql_binds_parameters(spark, sf_small):
    out = sql.ad_hoc_sql_on_transactions(
        spark, sf_small, "SELECT COUNT(*) AS n FROM transactions WHERE country = :c", {"c": "Portugal"}
    ).first()["n"]
    expected = analyses.prepared_lines(spark, sf_small).filter("country = 'Portugal'").count()
    assert out == expected


def test_script_total_equals_the_total_job(spark, sf_small):
    import json

    answers = sql.sql_script_results(spark, sf_small).filter("question = 'total_revenue'").collect()
    assert json.loads(answers[0]["answer"])["revenue"] == analyses.total_revenue(spark, sf_small).first()["revenue"]
