"""Selections, filters, projections, sorts and paging of invoice lines.

Filters are plain column predicates so that Catalyst pushes them into the
Parquet scan; sorts and limits become ``TakeOrderedAndProject`` when a limit
follows, which keeps only ``offset + k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import all_terms_in, contains_ci, search_terms, searchable_text

# The dashboard's default country selection.
DEFAULT_COUNTRIES = ("Portugal",)

DEEP_ROWS = 10_000  # rows before a page that a task may keep to find it

# Columns shown by the line browser, in display order.
SHOWN_COLUMNS = [
    "invoice",
    "invoice_date",
    "stock_code",
    "description",
    "quantity",
    "price",
    "customer_id",
    "country",
]

# Columns whose text a whole-table search looks at (price is not searched).
SEARCHED_COLUMNS = [
    "invoice",
    "invoice_date",
    "stock_code",
    "description",
    "quantity",
    "customer_id",
    "country",
]

# Display labels of the browser's column headers.
SHOWN_LABELS = {
    "invoice": "Invoice",
    "invoice_date": "Date",
    "stock_code": "Stock code",
    "description": "Description",
    "quantity": "Quantity",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}


def distinct_names(names: Iterable[str | None] | None) -> list[str]:
    """Selected names without repeats or nulls, in first-given order."""
    if names is None:
        return []
    return list(dict.fromkeys(n for n in names if n is not None))


def filter_countries(df: DataFrame, countries: Sequence[str] | None = DEFAULT_COUNTRIES) -> DataFrame:
    """Keep lines whose country equals a selected name exactly. Null never matches;
    an empty selection keeps nothing (same schema)."""
    names = distinct_names(countries)
    if not names:
        return df.filter(F.lit(False))
    return df.filter(F.col("country").isin(names))


def filter_non_negative(df: DataFrame, column: str = "revenue") -> DataFrame:
    """Gross lines: revenue >= 0. Zero stays, null goes."""
    return df.filter(F.col(column) >= 0)


def filter_min_quantity(agg: DataFrame, threshold: int = 1000, column: str = "year_quantity") -> DataFrame:
    """HAVING-style filter on an aggregated quantity."""
    return agg.filter(F.col(column) >= threshold)


def project_lines(tx: DataFrame, labels: bool = False) -> DataFrame:
    """The browser's columns, optionally under display labels."""
    out = tx.select(*SHOWN_COLUMNS)
    if labels:
        out = out.withColumnsRenamed(SHOWN_LABELS)
    return out


def text_of(df: DataFrame, column: str) -> Column:
    """A column as the text that searches and filters see."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(column), "yyyy-MM-dd")
    return F.col(column).cast("string")


def filter_columns(
    df: DataFrame,
    ranges: dict[str, tuple[object, object]] | None = None,
    contains: dict[str, str] | None = None,
) -> DataFrame:
    """Per-column filters, all combined: inclusive ranges on numbers and dates and
    case-insensitive substrings on text. A null value fails any filter on its column."""
    cond: Column = F.lit(True)
    for column, (lo, hi) in (ranges or {}).items():
        c = F.col(column)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
        cond = cond & c.isNotNull()
    for column, term in (contains or {}).items():
        cond = cond & contains_ci(text_of(df, column), term)
    return df.filter(cond)


def search_rows(df: DataFrame, text: str | None, columns: Sequence[str] = SEARCHED_COLUMNS) -> DataFrame:
    """Whole-table search: each white-space separated term must occur, ignoring case,
    in the text of at least one of ``columns``. No terms keeps every row."""
    terms = list(dict.fromkeys(search_terms(text)))
    if not terms:
        return df
    return df.filter(all_terms_in(searchable_text([text_of(df, c) for c in columns]), terms))


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the numeric columns (dates do not count)."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


def sort_result(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Order by the given keys; bare names sort ascending with nulls last."""
    return df.orderBy(*[F.asc_nulls_last(k) if isinstance(k, str) else k for k in keys])


def top_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The first k rows by ``measure`` descending, ties by ``tie_keys`` ascending, nulls last."""
    return df.orderBy(F.desc_nulls_last(measure), *[F.asc_nulls_last(c) for c in tie_keys]).limit(k)


def _part_with_page(df: DataFrame, order: Sequence[str], offset: int, size: int) -> tuple[DataFrame, int]:
    """The rows among which a deep page lies, and the rows before it there.

    Counts per value of the first sort column tell which value holds the page; within
    that value the next column does, until few rows are left before the page.  The
    values become filters, so the scan skips what lies outside."""
    for column in order:
        if offset <= DEEP_ROWS:
            break
        counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        # one row for each value, not for each line
        counted = counts.withColumn("end", F.sum("rows").over(Window.orderBy(F.asc_nulls_last("value"))))
        held = counted.where((F.col("end") > offset) & (F.col("end") - F.col("rows") < offset + size)).orderBy("end").collect()
        if not held:
            return df.filter(F.lit(False)), 0
        offset -= held[0]["end"] - held[0]["rows"]
        same = [F.col(column).eqNullSafe(F.lit(r["value"])) for r in held]
        df = df.filter(reduce(lambda a, b: a | b, same))
        if len(held) > 1:
            break
    return df, offset


def page_rows(df: DataFrame, order: Sequence[str], page: int = 1, size: int = 5) -> DataFrame:
    """Rows ``(page-1)*size+1`` to ``page*size`` under ``order`` (1-based page).

    Lines have no unique key, so every other column is appended to the sort to
    make pages repeatable whatever the partitioning.  A page beyond DEEP_ROWS rows is
    first narrowed down by counts, so that no task keeps all rows before it."""
    if page < 1:
        raise ValueError("page is 1-based")
    rest = [c for c in df.columns if c not in order]
    df, offset = _part_with_page(df, [*order, *rest], (page - 1) * size, size)
    return df.orderBy(*[F.asc_nulls_last(c) for c in [*order, *rest]]).offset(offset).limit(size)


def as_date(value: str | date) -> date:
    return value if isinstance(value, date) else date.fromisoformat(value)
