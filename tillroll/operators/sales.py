"""Revenue analyses of the prepared line table.

"Net" figures use every line; "gross" figures keep only lines whose revenue is
not negative.  Totals are exact decimal sums (see :mod:`tillroll.functions.money`),
computed as partial aggregates on each partition and merged after the shuffle,
so only one row per group and partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import invoice_year, iso_weekday, month_key, year_label
from tillroll.functions.money import (
    exact_revenue,
    money_sum,
    money_sum_or_zero,
    revenue_sum,
    sales_label,
)
from tillroll.operators.selection import (
    DEFAULT_COUNTRIES,
    filter_countries,
    filter_min_quantity,
    filter_non_negative,
    sort_result,
    top_k,
)


def total_revenue(tx: DataFrame) -> DataFrame:
    """Net grand total: one row, null when no line has a revenue."""
    return tx.agg(revenue_sum().alias("revenue"))


def revenue_by_product(tx: DataFrame) -> DataFrame:
    """Net revenue per (description, stock_code), largest first, no limit."""
    agg = tx.groupBy("description", "stock_code").agg(revenue_sum().alias("revenue"))
    return agg.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("description"), F.asc_nulls_last("stock_code"))


def top_countries(tx: DataFrame, k: int = 5) -> DataFrame:
    """The k countries with the highest gross revenue."""
    agg = filter_non_negative(tx).groupBy("country").agg(revenue_sum().alias("revenue"))
    return top_k(agg, "revenue", k, ["country"])


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Gross revenue per 'yyyy-MM' month, ascending."""
    agg = filter_non_negative(tx).groupBy(month_key("invoice_date").alias("month")).agg(revenue_sum().alias("revenue"))
    return sort_result(agg, "month")


def top_customers(tx: DataFrame, k: int = 3) -> DataFrame:
    """The k customers with the most lines (lines, not invoices; returns count).
    Anonymous lines do not rank."""
    agg = (
        tx.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return top_k(agg, "line_count", k, ["customer_id"])


def revenue_by_country_year(tx: DataFrame) -> DataFrame:
    """Gross revenue per country and year, ascending on both (null country last)."""
    agg = filter_non_negative(tx).groupBy("country", "invoice_year").agg(revenue_sum().alias("revenue"))
    return sort_result(agg, "country", "invoice_year")


def top_products_avg_revenue(tx: DataFrame, k: int = 6) -> DataFrame:
    """The k (description, stock_code) groups with the highest mean gross revenue per line."""
    agg = (
        filter_non_negative(tx)
        .groupBy("description", "stock_code")
        .agg(F.sum(exact_revenue()).alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .select(
            "description",
            "stock_code",
            F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")).alias("avg_revenue"),
        )
    )
    return top_k(agg, "avg_revenue", k, ["description", "stock_code"])


def top_products_avg_quantity(tx: DataFrame, k: int = 3) -> DataFrame:
    """The k descriptions with the highest mean quantity per line, among lines with
    non-negative revenue (the filter is on revenue, not quantity)."""
    agg = (
        filter_non_negative(tx)
        .groupBy("description")
        .agg(F.sum("quantity").alias("_sum"), F.count("quantity").alias("_n"))
        .select("description", F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")).alias("avg_quantity"))
    )
    return top_k(agg, "avg_quantity", k, ["description"])


def daily_revenue_exact(tx: DataFrame) -> DataFrame:
    """Per-day exact decimal revenue sums (kept decimal for further roll-ups)."""
    return tx.groupBy("invoice_date").agg(F.sum(exact_revenue()).alias("revenue"))


def daily_gross_revenue(tx: DataFrame) -> DataFrame:
    """Gross revenue per day over all countries, ascending by day."""
    agg = daily_revenue_exact(filter_non_negative(tx))
    return sort_result(agg.withColumn("revenue", F.col("revenue").cast("double")), "invoice_date")


def monthly_from_daily(daily_exact: DataFrame) -> DataFrame:
    """Roll daily exact totals up to months; equals :func:`monthly_revenue` on the same lines."""
    agg = daily_exact.groupBy(month_key("invoice_date").alias("month")).agg(money_sum(F.col("revenue")).alias("revenue"))
    return sort_result(agg, "month")


def daily_revenue(tx: DataFrame, countries: Sequence[str] | None = DEFAULT_COUNTRIES) -> DataFrame:
    """Net revenue per day for the selected countries pooled; days without lines are absent."""
    agg = daily_revenue_exact(filter_countries(tx, countries))
    return sort_result(agg.withColumn("revenue", F.col("revenue").cast("double")), "invoice_date")


def daily_revenue_of_totals(totals: DataFrame, countries: Sequence[str] | None = DEFAULT_COUNTRIES) -> DataFrame:
    """:func:`daily_revenue` from totals per country, day and description."""
    agg = filter_countries(totals, countries).groupBy("invoice_date").agg(F.sum("revenue").cast("double").alias("revenue"))
    return sort_result(agg, "invoice_date")


def lines_of_totals(totals: DataFrame) -> DataFrame:
    """Totals per country, day and description as if each were a line with their units."""
    return totals.withColumns({"invoice_year": invoice_year("invoice_date"), "quantity": F.col("units")})


def product_year_quantity(tx: DataFrame, countries: Sequence[str] | None = DEFAULT_COUNTRIES) -> DataFrame:
    """Net units per (description, invoice_year) over the selected countries pooled."""
    return (
        filter_countries(tx, countries)
        .groupBy("description", "invoice_year")
        .agg(F.sum("quantity").cast("bigint").alias("year_quantity"))
    )


def pivot_years(agg: DataFrame, years: Sequence[int] | None = None, value: str = "year_quantity") -> DataFrame:
    """Long (description, invoice_year, value) to wide: one column Y<year> per year.

    A missing cell is null. Passing the years avoids a job that discovers them;
    a listed year without data gives an all-null column."""
    labelled = agg.withColumn("_label", year_label("invoice_year"))
    if years is None:
        found = sorted(r[0] for r in agg.select("invoice_year").distinct().collect() if r[0] is not None)
        years = found
    labels = [f"Y{y}" for y in years]
    wide = labelled.groupBy("description").pivot("_label", labels).agg(F.max(value))
    return wide.select("description", *[F.col(l).cast(agg.schema[value].dataType).alias(l) for l in labels])


def join_coordinates(df: DataFrame, coords: DataFrame) -> DataFrame:
    """Inner equi-join on the exact country name: unmatched countries vanish and a
    country with several coordinate rows pairs with each of them."""
    return df.join(coords.select("country", "lat", "lon"), on="country", how="inner")


def country_totals(lines: DataFrame, coords: DataFrame) -> DataFrame:
    """Net units and revenue per located (country, lat, lon).

    Lines are aggregated per country *before* the join, so the join sees one row
    per country instead of every line; re-summing after the join reproduces the
    line-level pairing (two identical coordinate rows double the totals)."""
    per_country = lines.groupBy("country").agg(
        F.sum("quantity").alias("volume"), F.sum(exact_revenue()).alias("revenue_exact")
    )
    return located_totals(per_country, coords)


def located_totals(per_country: DataFrame, coords: DataFrame) -> DataFrame:
    """Countries' totals (volume, revenue_exact) summed per position of the country."""
    located = join_coordinates(per_country, coords)
    return located.groupBy("country", "lat", "lon").agg(
        F.sum("volume").cast("bigint").alias("volume"), F.sum("revenue_exact").alias("revenue_exact")
    )


def sales_by_country(tx: DataFrame, coords: DataFrame, countries: Sequence[str] | None = DEFAULT_COUNTRIES) -> DataFrame:
    """One located, labelled row per selected country for the map."""
    return labelled_totals(country_totals(filter_countries(tx, countries), filter_countries(coords, countries)))


def sales_by_country_of_totals(
    totals: DataFrame, coords: DataFrame, countries: Sequence[str] | None = DEFAULT_COUNTRIES
) -> DataFrame:
    """:func:`sales_by_country` from totals per country, day and description."""
    per_country = filter_countries(totals, countries).groupBy("country").agg(
        F.sum("units").alias("volume"), F.sum("revenue").alias("revenue_exact")
    )
    return labelled_totals(located_totals(per_country, filter_countries(coords, countries)))


def labelled_totals(totals: DataFrame) -> DataFrame:
    """Located totals with the text of their map marker."""
    return totals.select(
        "country",
        "lat",
        "lon",
        "volume",
        F.col("revenue_exact").cast("double").alias("revenue"),
        sales_label("volume", F.col("revenue_exact")).alias("label"),
    )


def distinct_countries(tx: DataFrame) -> DataFrame:
    """Distinct country values in the order they first occur in time.

    The ranking window runs over the aggregated table (one row per country
    spelling), never over lines."""
    first = tx.groupBy("country").agg(F.min("invoice_ts").alias("first_seen"))
    w = Window.orderBy(F.asc_nulls_last("first_seen"), F.asc_nulls_last("country"))
    return first.withColumn("position", F.row_number().over(w).cast("int")).orderBy("position")


def top_products_per_country(tx: DataFrame, k: int = 5) -> DataFrame:
    """Per country, the k stock codes with the highest net revenue (rank 1..k)."""
    agg = (
        tx.filter(F.col("country").isNotNull() & F.col("revenue").isNotNull())
        .groupBy("country", "stock_code")
        .agg(F.sum(exact_revenue()).alias("_rev"))
    )
    w = Window.partitionBy("country").orderBy(F.desc("_rev"), F.asc_nulls_last("stock_code"))
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("country", "rank", "stock_code", F.col("_rev").cast("double").alias("revenue"))


def rolling_revenue(tx: DataFrame, days: int = 7) -> DataFrame:
    """Net revenue per (country, day) with a trailing ``days``-day total.

    The range frame counts calendar days, so days without lines add nothing."""
    daily = (
        tx.filter(F.col("country").isNotNull())
        .groupBy("country", "invoice_date")
        .agg(F.coalesce(F.sum(exact_revenue()), F.lit(0).cast("decimal(38,6)")).alias("_rev"))
        .withColumn("_day", F.unix_date("invoice_date"))
    )
    w = Window.partitionBy("country").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "country",
        "invoice_date",
        F.col("_rev").cast("double").alias("revenue"),
        F.sum("_rev").over(w).cast("double").alias(f"revenue_{days}d"),
    )


def monthly_net_vs_gross(tx: DataFrame) -> DataFrame:
    """Per month: net, gross (revenue >= 0) and negative (revenue < 0) totals."""
    amount = exact_revenue()
    return (
        tx.groupBy(month_key("invoice_date").alias("month"))
        .agg(
            money_sum_or_zero(amount).alias("net"),
            money_sum_or_zero(F.when(F.col("revenue") >= 0, amount)).alias("gross"),
            money_sum_or_zero(F.when(F.col("revenue") < 0, amount)).alias("negative"),
        )
        .orderBy("month")
    )


def returns_by_country(tx: DataFrame) -> DataFrame:
    """Cancellation lines (invoice starting with 'C'), units and value returned per country."""
    cancel = F.col("invoice").startswith("C")
    return tx.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(cancel, F.lit(1))).alias("cancel_lines"),
        (-F.coalesce(F.sum(F.when(cancel, F.col("quantity"))), F.lit(0))).cast("bigint").alias("units_returned"),
        (-F.coalesce(F.sum(F.when(cancel, exact_revenue())), F.lit(0).cast("decimal(38,6)"))).cast("double").alias(
            "value_returned"
        ),
    )


def country_year_revenue_pivot(tx: DataFrame, years: Sequence[int] = (2009, 2010, 2011)) -> DataFrame:
    """Gross revenue per country, one column Y<year> per year, null where a country has no gross line."""
    labels = [f"Y{y}" for y in years]
    gross = filter_non_negative(tx).withColumn("_label", year_label("invoice_year"))
    wide = gross.groupBy("country").pivot("_label", labels).agg(F.sum(exact_revenue()))
    return wide.select("country", *[F.col(l).cast("double").alias(l) for l in labels])


def revenue_share_by_country(tx: DataFrame) -> DataFrame:
    """Each country's net revenue and its share of the grand total.

    The total is a window over the aggregated table (one row per country)."""
    per_country = tx.groupBy("country").agg(F.sum(exact_revenue()).alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy())
    return per_country.select(
        "country",
        F.col("_rev").cast("double").alias("revenue"),
        F.try_divide(F.col("_rev").cast("double"), F.when(total != 0, total.cast("double"))).alias("share"),
    )


def hourly_weekday_profile(tx: DataFrame) -> DataFrame:
    """Lines and net revenue by ISO weekday (1 = Monday) and hour of the day."""
    return (
        tx.groupBy(iso_weekday("invoice_ts").cast("int").alias("weekday"), F.hour("invoice_ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"), revenue_sum().alias("revenue"))
        .orderBy("weekday", "hour")
    )


def top_selling_products(
    tx: DataFrame,
    countries: Sequence[str] | None = DEFAULT_COUNTRIES,
    threshold: int = 1000,
    years: Sequence[int] | None = (2009, 2010, 2011),
) -> DataFrame:
    """Product x year units, keeping only cells that reach the threshold, as a wide table."""
    cells = filter_min_quantity(product_year_quantity(tx, countries), threshold)
    if years is not None:
        cells = cells.filter(F.col("invoice_year").isin(list(years)))
    wide = pivot_years(cells, years)
    return sort_result(wide, "description")


def monthly_revenue_by_region(tx: DataFrame, coords: DataFrame) -> DataFrame:
    """Net revenue per month and continent of the country (exact country match).

    Lines are first summed per (month, country); each country then takes its
    distinct continents from the coordinates, so a country listed twice in one
    continent counts once. Countries without coordinates form the null region."""
    per_country = tx.groupBy(month_key("invoice_date").alias("month"), "country").agg(
        F.sum(exact_revenue()).alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )
    regions = coords.filter(F.col("country").isNotNull()).select("country", "region_name").distinct()
    located = per_country.join(regions, "country", "left")
    return located.groupBy("month", "region_name").agg(
        F.sum("_rev").cast("double").alias("revenue"), F.sum("_lines").cast("bigint").alias("lines")
    )
