"""Money expressions.

Line revenue is stored as a double (quantity x price), but every total is
summed as an exact decimal and converted to double only at the end.  Exact
sums do not depend on how rows are spread over partitions or in which order
partial aggregates are merged, so results are reproducible on any cluster
layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit prices carry at most a few decimals; six keeps sub-cent prices exact.  Times a
# ten-digit quantity this fills the widest decimal.
PRICE_DECIMAL = "decimal(27,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Quantity x price as a double; null when either side is null."""
    return _col(quantity).cast("double") * _col(price)


def exact_revenue(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Quantity x price as an exact decimal, for summing. A price that is not a finite
    number within the decimal's range fails the job: no total leaves a line out unsaid."""
    p = _col(price)
    refused = F.raise_error(F.concat(F.lit("price can't be summed: "), p.cast("string"))).cast(PRICE_DECIMAL)
    exact = F.coalesce(p.try_cast(PRICE_DECIMAL), F.when(p.isNotNull(), refused))
    return exact * _col(quantity).cast("decimal(10,0)")


def money_sum(amount: Column) -> Column:
    """Exact decimal sum of ``amount`` returned as a double (null over no values)."""
    return F.sum(amount).cast("double")


def revenue_sum(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Net revenue total of a group, nulls skipped."""
    return money_sum(exact_revenue(quantity, price))


def money_sum_or_zero(amount: Column) -> Column:
    """Like :func:`money_sum` but a sum over nothing is 0."""
    return F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38,6)")).cast("double")


def round_half_up(amount: Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(amount, digits)


def format_money(price: Column | str = "price", symbol: str = " €") -> Column:
    """Price as display text: '-' when negative, the symbol, then the absolute value
    rounded half away from zero to two decimals with comma thousands separators.
    Null stays null."""
    p = _col(price)
    rounded = F.round(F.abs(p.cast(PRICE_DECIMAL)), 2)
    sign = F.when(p < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(p.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(sign, F.lit(symbol), F.format_number(rounded, 2))
    )


def sales_label(volume: Column | str, revenue_exact: Column) -> Column:
    """Map marker text: units and revenue (rounded half away from zero, two decimals)."""
    return F.concat(
        F.lit("Sales volume: "),
        _col(volume).cast("string"),
        F.lit(", Total revenue: "),
        F.round(revenue_exact, 2).cast("decimal(38,2)").cast("string"),
    )


def round_display(x: Column | str, digits: int = 2) -> Column:
    """Round for display, halves to even."""
    return F.bround(_col(x), digits)
