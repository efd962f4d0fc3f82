"""Basket rules against a plain depth-first search over sets of invoices."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.helpers import same_rows, spark_rows
from tillroll.operators.basket_rules import basket_rules, frequent_sets
from tillroll.plans.activity import find_basket_rules
from tillroll.plans.common import prepared_lines

LINE = "invoice string, stock_code string, quantity int"


def searched_rules(lines) -> list[tuple]:
    """``lines``: (invoice, stock_code, quantity)."""
    holders = defaultdict(set)
    for invoice, code, quantity in lines:
        if quantity > 0 and invoice[0] not in "CA":
            holders[code].add(invoice)
    total = len(set().union(*holders.values()))
    sets = {}

    def extend(codes, invoices, later):
        for i, code in enumerate(later):
            common = invoices & holders[code] if codes else holders[code]
            if 50 * len(common) >= total:
                sets[codes + (code,)] = len(common)
                extend(codes + (code,), common, later[i + 1 :])

    extend((), set(), sorted(holders))
    rules = []
    for codes, n in sets.items():
        for code in codes if len(codes) > 1 else ():
            basket = tuple(c for c in codes if c != code)
            confidence = n / sets[basket]
            rules.append((basket, code, n, confidence, confidence / (len(holders[code]) / total)))
    return rules


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rules_equal_a_full_search(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    lines = prepared_lines(spark, source).select("invoice", "stock_code", "quantity").collect()
    want = searched_rules(lines)
    assert max(len(basket) for basket, *_ in want) > 3
    assert same_rows(spark_rows(find_basket_rules(spark, source)), want, rel=1e-12) is None


def test_support_is_met_at_exactly_two_percent(spark):
    """100 invoices: the pair A, B is on two of them, the pair A, C on one."""
    rows = [(str(i), "Z", 1) for i in range(100)] + [("1", "A", 1), ("2", "A", 1), ("2", "A", 3), ("1", "B", 1), ("2", "B", 1)]
    rows += [("2", "C", 1), ("3", "C", -1), ("C4", "C", 1)]
    found = {(tuple(r.basket), r.next_code) for r in basket_rules(spark.createDataFrame(rows, LINE)).collect()}
    assert found == {(basket, code) for basket, code, *_ in searched_rules(rows)}
    assert (("A",), "B") in found and (("A", "Z"), "B") in found and not any("C" in b + (c,) for b, c in found)


def test_no_sales_give_no_rules(spark):
    assert basket_rules(spark.createDataFrame([("C1", "A", 1)], LINE)).count() == 0
    alone = [(str(i), f"P{i}", 1) for i in range(60)]  # no code is frequent
    assert basket_rules(spark.createDataFrame(alone, LINE)).count() == 0


@pytest.mark.parametrize("part_invoices", [1000, 60, 7])
def test_sets_do_not_depend_on_the_parts_that_search_for_them(spark, part_invoices):
    """Some of the sets are rare in most parts, and some are frequent in one part only."""
    draw = random.Random(5)
    baskets = {str(i): draw.sample("ABCDEFGH", draw.choice([1, 2, 3, 5])) for i in range(300)}  # made up
    held = Counter(codes for basket in baskets.values() for n in range(1, 6) for codes in combinations(sorted(basket), n))
    want = {codes: n for codes, n in held.items() if n >= 12}
    assert max(map(len, want)) > 2 and len(want) < len(held)
    lines = spark.createDataFrame([(i, code) for i, basket in baskets.items() for code in basket], "invoice string, stock_code string")
    found = frequent_sets(lines, 300, percent=4, part_invoices=part_invoices).collect()
    assert len(found) == len(want) and {tuple(r.codes): r.invoices for r in found} == want
