"""The search index leaves out blocks of lines, but no matching line."""

import pytest

from tests.helpers import same_rows, spark_rows
from tests.test_line_store import copied, scanned_rows
from tillroll.plans import dashboard, search_index

SEARCHES = ["RED  Heart", "united 2011-03", "a", None, "é", "nothing-like-this", "post 1"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_indexed_search_reads_less_and_finds_the_same(spark, data_root, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(search_index, "BLOCK_ROWS", 2000)
    source = copied(f"{data_root}/{folder}", tmp_path, ("lines_sheet1", "lines_sheet2"))
    lines = dashboard.search_lines(spark, source, "")
    code, customer = lines.filter("customer_id is not null").select("stock_code", "customer_id").first()
    searches = [*SEARCHES, code.lower(), f"{customer} {code}"]
    before = [spark_rows(dashboard.search_lines(spark, source, text)) for text in searches]

    blocks = search_index.index_lines_for_search(spark, source)
    assert blocks.agg({"blocks": "max"}).first()[0] > 20
    for text, rows in zip(searches, before):
        assert same_rows(spark_rows(dashboard.search_lines(spark, source, text)), rows) is None, text
    name = lines.filter("description is not null").groupBy("description").count().orderBy("count", "description").first()[0]
    assert scanned_rows(search_index.candidate_lines(spark, source, name)) < lines.count() / 2


def test_a_piece_is_three_characters_long(spark):
    texts = spark.createDataFrame([("abcd",), ("ab",), ("",), ("über",), (None,)], "text string")
    found = [r[0] for r in texts.select(search_index.pieces_of(texts["text"])).collect()]
    assert found == [["abc", "bcd"], [], [], ["übe", "ber"], []]
