"""Product names, recommendations and the stored summary against brute force and hand-made rows."""

from collections import Counter
from datetime import date

import pytest

from tests.helpers import same_rows, spark_rows
from tillroll.operators.prepare import without_shared_copies
from tillroll.operators.products import linked_codes, product_master
from tillroll.operators.recommend import purchases, recommend_products
from tillroll.plans.common import prepared_lines
from tillroll.sources.tables import read_sheet


def master_by_hand(rows):
    """Merge codes that share a name until nothing changes; rows are (code, description, revenue)."""
    product = {code: code for code, _, _ in rows}
    naming = [(c, d) for c, d, r in rows if d is not None and d.strip(" ") and r is not None and r > 0]
    by_name = {}
    for code, text in naming:
        by_name.setdefault(" ".join(w for w in text.lower().split(" ") if w), set()).add(code)
    changed = True
    while changed:
        changed = False
        for codes in by_name.values():
            least = min(product[c] for c in codes)
            for c in codes:
                changed |= product[c] != least
                product[c] = least
    names = {}
    for code, text in naming:
        names.setdefault(product[code], Counter())[text] += 1
    best = {p: min(n, key=lambda t: (-n[t], t)) for p, n in names.items()}
    return [(c, p, best.get(p)) for c, p in product.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_master(spark, data_root, folder):
    lines = prepared_lines(spark, f"{data_root}/{folder}")
    want = master_by_hand(spark_rows(lines.select("stock_code", "description", "revenue")))
    assert same_rows(spark_rows(product_master(lines)), want) is None


def test_codes_linked_by_a_long_chain(spark):
    chain = [(f"{i:03}", f"name {i + k}") for i in range(60) for k in (0, 1)]
    found = linked_codes(spark.createDataFrame(chain + [("x", "alone")], "stock_code string, name string"))
    assert {tuple(r) for r in found.collect()} == {(f"{i:03}", "000") for i in range(60)} | {("x", "x")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_beat_chance(spark, data_root, folder):
    day = date(2011, 6, 1)
    lines = prepared_lines(spark, f"{data_root}/{folder}")
    before, after = {}, {}
    for customer, code, at in spark_rows(purchases(lines).select("customer_id", "stock_code", "invoice_date").distinct()):
        (before if at < day else after).setdefault(customer, set()).add(code)
    sold = set().union(*before.values())
    given = {}
    for customer, rank, code, score in sorted(spark_rows(recommend_products(lines, day))):
        given.setdefault(customer, []).append((rank, code, score))
    assert given.keys() == {c for c in before if sold - before[c]}
    hits = chance = 0
    for customer, rows in given.items():
        open_ = sold - before[customer]
        codes = {code for _, code, _ in rows}
        assert [r for r, _, _ in rows] == list(range(1, min(10, len(open_)) + 1))
        assert len(codes) == len(rows) and codes <= open_
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
        later = after.get(customer, set())
        hits += len(codes & later)
        chance += len(codes) * len(open_ & later) / len(open_)
    print(folder, hits, chance, hits / chance)
    assert hits >= 1.5 * chance


def test_rows_of_both_sheets_count_once_in_either_order(spark, odd_dir):
    a, b = read_sheet(spark, odd_dir, 1), read_sheet(spark, odd_dir, 2)
    one, two = Counter(spark_rows(a)), Counter(spark_rows(b))
    want = list((one | two).elements())
    assert same_rows(spark_rows(without_shared_copies(a, b)), want) is None
    assert same_rows(spark_rows(without_shared_copies(b, a)), want) is None
