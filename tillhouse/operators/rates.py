"""Daily exchange rates: a dense calendar per currency with the last published rate carried forward.

The calendar is bounded by the published date range, so it stays small whatever the size of
the booking data; its bounds reach the driver as two dates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _date_bounds(staged_rates: DataFrame):
    row = staged_rates.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi")).first()
    return row["lo"], row["hi"]


def _days(lo, hi) -> Column:
    return F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY")))


def calendar_days(staged_rates: DataFrame) -> DataFrame:
    """Every day from the first to the last published date, inclusive."""
    lo, hi = _date_bounds(staged_rates)
    spark = staged_rates.sparkSession
    if lo is None:
        return spark.createDataFrame([], "rate_date date")
    return spark.range(1).select(_days(lo, hi).alias("rate_date"))


def calendar_grid(staged_rates: DataFrame) -> DataFrame:
    """Every day of the published range for every currency found, with no rate columns."""
    lo, hi = _date_bounds(staged_rates)
    currencies = staged_rates.select("currency").distinct()
    if lo is None:
        return currencies.select(F.lit(None).cast("date").alias("rate_date"), "currency").where(F.lit(False))
    return currencies.select(_days(lo, hi).alias("rate_date"), "currency")


def forward_fill(grid: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Each grid day gets the latest rate published on or before it, per currency.

    Days before a currency's first publication stay NULL. The window is partitioned by
    currency over the bounded calendar, never over booking data.
    """
    published = staged_rates.select("rate_date", "currency", "usd_per_unit",
                                    F.col("rate_date").alias("_published")).distinct()
    w = Window.partitionBy("currency").orderBy("rate_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(published, ["rate_date", "currency"], "left").select(
        "rate_date", "currency",
        F.last("usd_per_unit", ignorenulls=True).over(w).alias("usd_per_unit"),
        F.last("_published", ignorenulls=True).over(w).alias("published_on"),
    )
    return filled.withColumn("is_carried_forward", F.col("published_on") != F.col("rate_date"))


def daily_rates(staged_rates: DataFrame, quote: str = "USD") -> DataFrame:
    """The dense rate table plus the quote currency itself at 1 on every calendar day."""
    filled = forward_fill(calendar_grid(staged_rates), staged_rates)
    quote_rows = calendar_days(staged_rates).select(
        "rate_date", F.lit(quote).alias("currency"),
        F.lit(Decimal("1.000000")).cast("decimal(18,6)").alias("usd_per_unit"),
        F.col("rate_date").alias("published_on"), F.lit(False).alias("is_carried_forward"))
    return filled.unionByName(quote_rows)
