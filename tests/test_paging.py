"""Deep pages hold the same rows as the whole sorted table cut into pages."""

import pytest

from tests.helpers import spark_rows
from tillroll.operators import selection
from tillroll.operators.selection import page_rows, project_lines
from tillroll.plans.common import prepared_lines
from tillroll.plans.dashboard import BROWSE_ORDER


@pytest.mark.parametrize("order", [BROWSE_ORDER, ["customer_id"], ["country", "price"]])
def test_deep_pages(spark, odd_dir, monkeypatch, order):
    monkeypatch.setattr(selection, "DEEP_ROWS", 50)
    lines = project_lines(prepared_lines(spark, odd_dir)).where("quantity > 10").cache()
    columns = [*order, *[c for c in lines.columns if c not in order]]
    rows = sorted(spark_rows(lines), key=lambda r: [(v is None, v if v is not None else 0) for v in (r[lines.columns.index(c)] for c in columns)])
    for page in (1, 11, 12, 700, len(rows) // 7, len(rows) // 7 + 1, len(rows) // 7 + 2, 10**6):
        assert spark_rows(page_rows(lines, order, page, 7)) == rows[(page - 1) * 7 : page * 7], page
    lines.unpersist()


def test_a_deep_page_reads_its_range_only(spark, sf_mid, monkeypatch):
    monkeypatch.setattr(selection, "DEEP_ROWS", 50)
    page = page_rows(project_lines(prepared_lines(spark, sf_mid)), BROWSE_ORDER, 9000)
    page.collect()
    plan = page._jdf.queryExecution().executedPlan().toString()
    limit = int(plan.split("TakeOrderedAndProject(limit=")[1].split(",")[0])
    assert limit <= 60
