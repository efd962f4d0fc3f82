"""Case-insensitive text matching used by the line browser."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def search_terms(text: str | None) -> list[str]:
    """Split search text on white space, drop empty pieces and lower-case each term."""
    if not text:
        return []
    return [t.lower() for t in text.split() if t]


def contains_ci(text: Column, term: str) -> Column:
    """True when ``term`` occurs in ``text`` ignoring case; false for null text."""
    return F.coalesce(F.contains(F.lower(text), F.lower(F.lit(term))), F.lit(False))


def searchable_text(texts: list[Column]) -> Column:
    """The columns' texts lower-cased and joined by newlines (nulls left out).

    Search terms are split on white space, so no term contains a newline and a
    term occurs in this text exactly when it occurs in one of the columns."""
    return F.lower(F.concat_ws("\n", *texts))


def all_terms_in(text: Column, terms: list[str]) -> Column:
    """Every (already lower-case) term occurs in ``text``; true when there are no terms."""
    if not terms:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [F.contains(text, F.lower(F.lit(t))) for t in terms])
