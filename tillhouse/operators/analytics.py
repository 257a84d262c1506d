"""Operational analytics over the model: daily venue figures, refund outcomes, name conflicts,
calendar and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import fold_name


def venue_daily_kpis(mart: DataFrame, fct_booking: DataFrame) -> DataFrame:
    """Bookings, cancellations, guests and net takings per venue and local activity date.

    Guests count live bookings' party sizes. The USD figure is NULL for a day on which any
    booking lacks a rate, rather than silently leaving that booking out.
    """
    sizes = fct_booking.select("booking_key", "party_size")
    j = mart.join(sizes, "booking_key", "left")
    live = ~F.col("is_cancelled")
    return j.groupBy("venue_key", "activity_date_local").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
        F.coalesce(F.sum(F.when(live, F.col("party_size"))), F.lit(0)).cast("bigint").alias("guests"),
        F.sum("net_takings").cast("decimal(22,2)").alias("net_takings"),
        F.when(F.count("fx_rate") == F.count(F.lit(1)), F.round(F.sum("net_takings_usd"), 2))
        .cast("decimal(38,2)").alias("net_takings_usd"),
    )


def refund_outcome(collected: str = "collected", refunded: str = "refunded", cancelled: str = "is_cancelled"):
    """The money outcome of one booking, taking the first rule that applies."""
    c, r, x = F.col(collected), F.col(refunded), F.col(cancelled)
    return (F.when(x & (r == 0), F.lit("cancelled, nothing refunded"))
            .when(x & (r > 0) & (r < c), F.lit("cancelled, part refunded"))
            .when(x & (c > 0) & (r >= c), F.lit("cancelled, fully refunded"))
            .when(x & (c == 0), F.lit("cancelled, unpaid"))
            .when(x, F.lit("cancelled, other"))
            .when(r > 0, F.lit("live, refund given"))
            .when(c == 0, F.lit("live, unpaid"))
            .otherwise(F.lit("live, paid")))


def refund_outcome_profile(mart: DataFrame, fct_payment: DataFrame) -> DataFrame:
    """Bookings per platform and money outcome, and how many of them were paid in several parts."""
    splits = fct_payment.groupBy("booking_key").agg(
        F.count_if(F.col("payment_type") == "collection").alias("_collections"))
    j = mart.join(splits, "booking_key", "left")
    return j.groupBy("platform", refund_outcome().alias("outcome")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("_collections") > 1).alias("split_payments"))


def prepaid_balance_by_month(fct_payment: DataFrame, fct_booking: DataFrame) -> DataFrame:
    """Per venue and month: cash received, takings of that month's activities, and the balance before and after.

    Payments without a local time or whose booking has no activity date are left out. The running
    balance is worked out over one row per venue and month.
    """
    days = fct_booking.groupBy("booking_key", "venue_key").agg(F.max("activity_date_local").alias("_day"))
    dated = fct_payment.join(days, ["booking_key", "venue_key"]).where(
        F.col("_day").isNotNull() & F.col("paid_at_local").isNotNull())
    money, none = F.col("amount"), F.lit(0).cast("decimal(12,2)")
    entry = lambda time, cash, takings: F.struct(
        F.date_format(time, "yyyy-MM").alias("month"), cash.alias("cash"), takings.alias("takings"))
    months = dated.select("venue_key", F.explode(F.array(
        entry("paid_at_local", money, none), entry("_day", none, money))).alias("e")).groupBy("venue_key", "e.month").agg(
        F.sum("e.cash").cast("decimal(22,2)").alias("cash"), F.sum("e.takings").cast("decimal(22,2)").alias("takings"))
    so_far = Window.partitionBy("venue_key").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("cash") - F.col("takings")).over(so_far)
    return months.withColumn("closing", closing.cast("decimal(22,2)")).select(
        "venue_key", "month", (F.col("closing") - F.col("cash") + F.col("takings")).cast("decimal(22,2)").alias("opening"),
        "cash", "takings", "closing")


def email_name_conflicts(dim_customer: DataFrame) -> DataFrame:
    """Cleaned emails whose records carry more than one distinct name (NULL counts as a value)."""
    c = dim_customer.where(F.col("email").isNotNull())
    g = c.groupBy("email").agg(
        F.count_distinct(F.struct(fold_name("first_name").alias("f"), fold_name("last_name").alias("l"))).alias("names"),
        F.count(F.lit(1)).alias("records"))
    return g.where(F.col("names") > 1)


def date_dimension(fct_booking: DataFrame) -> DataFrame:
    """Every date from the earliest to the latest local activity or booking date, with calendar fields.

    The bounds come from one aggregate and the days are generated from it, so the whole job
    is one small plan whose size follows the calendar span, not the bookings.
    """
    booked = F.to_date("booked_at_local")
    bounds = fct_booking.agg(F.least(F.min("activity_date_local"), F.min(booked)).alias("lo"),
                             F.greatest(F.max("activity_date_local"), F.max(booked)).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    iso = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    return days.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        iso.alias("iso_weekday"), F.date_format("date", "yyyy-MM").alias("month_label"),
        (iso >= 6).alias("is_weekend"))


def product_dimension(fct_booking: DataFrame, dim_venue: DataFrame) -> DataFrame:
    """Distinct products booked per platform and vertical, with a key and a booking count."""
    venues = dim_venue.select("venue_key", "vertical")
    j = fct_booking.select("venue_key", "platform", "product").join(venues, "venue_key")
    g = j.groupBy("platform", "vertical", "product").agg(F.count(F.lit(1)).alias("bookings"))
    key = F.md5(F.concat(F.col("platform"), F.lit("|product|"), F.col("product")))
    return g.select(key.alias("product_key"), "platform", "vertical", "product", "bookings")
