"""Licences of one kind are told apart, and one that is denied is none."""

import pytest

from tillroll.llm import licences

NAMED = {
    "Licensed under CC BY-SA 3.0.": "CC BY-SA",
    "This page is licensed under a Creative Commons Attribution-NoDerivatives 4.0 License.": "CC BY-ND",
    "Content is licensed under CC BY-NC-SA 4.0.": "CC BY-NC-SA",
    "Licensed under CC BY 4.0.": "CC BY",
    "This library is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL",
    "This work is licensed under the GNU General Public License, version 2.": "GPL",
    "Released under the ISC License.": "ISC",
    "Released under the MIT License.": "MIT",
    "This is not licensed under the MIT License.": None,
    "The text was not released under the Apache License, Version 2.0.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    lines = [(k, f"The {w} stood near the old mill.\nLater we walked home and read a {w} by the fire.") for k, w in enumerate("cup lamp book hat".split() * 20)]
    return licences.fit_licences(spark.createDataFrame(lines, "doc_id long, text string"))


@pytest.mark.parametrize("text", NAMED)
def test_named(model, text):
    found = [hit[1] for hit in model.notices_in(f"Some text before.\n\n{text}\n\nSome text after.")]
    assert found == ([NAMED[text]] if NAMED[text] else [])


def test_odd_rows(spark, model):
    rows = spark.createDataFrame([(None, 1), ("", 1), ("word " * 200_000, 1)], "text string, licence int")
    assert [r[0] for r in rows.select(licences.licences_of(model)("text")).collect()] == [[], [], []]
    empty = licences.fit_licences(rows.select("text", rows.licence.alias("doc_id")).limit(0))
    assert [hit[1] for hit in empty.notices_in("Released under the MIT License.")] == ["MIT"]
