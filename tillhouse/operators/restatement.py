"""Month close: what a month's takings were when first reported, and how far they moved since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import source_key
from tillhouse.functions.times import parse_instant, parse_wall, utc_to_local


def landed_dates(reservation_feed: DataFrame, ticket_snapshots: DataFrame, bookings: DataFrame,
                 versioned: str = "hopscotch", snapshot: str = "apex") -> DataFrame:
    """The activity date that each row of the daily change extracts gives its booking, in the venue's zone.

    ``bookings`` has booking_key and tz. ``rank`` orders a booking's rows: by version for reservations, by
    extract date for tickets. Rows without a date are left out.
    """
    day = F.col("extract_date").cast("date")
    feed = reservation_feed.select(
        source_key(versioned, "reservation", "reservation_key").alias("booking_key"), day.alias("landed_on"),
        F.col("version_seq").cast("int").alias("rank"), parse_instant("session_start_ts").alias("_start"))
    feed = feed.join(bookings.select("booking_key", "tz").distinct(), "booking_key").select(
        "booking_key", "landed_on", "rank", F.to_date(utc_to_local("_start", "tz")).alias("activity_date"))
    tickets = ticket_snapshots.select(
        source_key(snapshot, "ticket", "ticket_no", scope="site_no").alias("booking_key"), day.alias("landed_on"),
        F.unix_date(day).alias("rank"), F.to_date(parse_wall("session_local")).alias("activity_date"))
    return feed.unionByName(tickets).where(F.col("activity_date").isNotNull())


def landed_payments(staged_movements: DataFrame, staged_settlements: DataFrame,
                    versioned: str = "hopscotch", snapshot: str = "apex") -> DataFrame:
    """Signed amounts per booking with the day they landed: the day after payment, NULL without a date."""
    return staged_movements.select(
        source_key(versioned, "reservation", "reservation_key").alias("booking_key"), "amount",
        F.date_add(F.to_date("paid_at_utc"), 1).alias("paid_landed_on")).unionByName(staged_settlements.select(
            source_key(snapshot, "ticket", "ticket_no", scope="site_no").alias("booking_key"), "amount",
            F.date_add(F.to_date("paid_at_local"), 1).alias("paid_landed_on")))


def _closing_day(day: Column, closing_day: int) -> Column:
    return F.date_add(F.add_months(F.trunc(day, "month"), 1), closing_day - 1)


def dates_at_close(landed: DataFrame, closing_day: int) -> DataFrame:
    """Each booking's activity date as known when the books of that date's month closed.

    A date is known from the day it lands until a row of equal or higher rank brings another. A booking
    counts in a month if the date known at the end of the month's closing day lies in that month, so a
    booking that moves can count in several months, but once in each.
    """
    daily = landed.groupBy("booking_key", "landed_on").agg(F.max(F.struct("rank", "activity_date")).alias("_state"))
    days = Window.partitionBy("booking_key").orderBy("landed_on")
    known = daily.select("booking_key", "landed_on", F.max("_state").over(days)["activity_date"].alias("activity_date"),
                         F.lead("landed_on").over(days).alias("_until"))
    closed_on = _closing_day(F.col("activity_date"), closing_day)
    return known.withColumn("closed_on", closed_on).where(
        (F.col("landed_on") <= F.col("closed_on")) & (F.col("_until").isNull() | (F.col("closed_on") < F.col("_until")))
    ).select("booking_key", "activity_date", "closed_on")


def month_restatement(takings: DataFrame, bookings: DataFrame, landed: DataFrame, payments: DataFrame,
                      dim_fx_daily: DataFrame, closing_day: int = 5) -> DataFrame:
    """Per venue and activity month: takings as first reported, as they stand now, and the change.

    ``takings`` are the takings per booking that count, ``bookings`` the same bookings with venue and
    currency. A month is first reported at the end of its closing day in the next month, from the dates
    and payments landed by then. Amounts without a rate are left out; both sums are exact and rounded once.
    """
    rates = dim_fx_daily.select(F.col("rate_date").alias("activity_date"), "currency", "usd_per_unit")
    month = lambda day: F.date_format(day, "yyyy-MM").alias("month")
    exact = "decimal(38,8)"
    in_time = F.col("paid_landed_on").isNull() | (F.col("paid_landed_on") <= F.col("closed_on"))
    then = bookings.select("booking_key", "venue_key", "currency").join(dates_at_close(landed, closing_day), "booking_key")
    then = then.join(rates, ["activity_date", "currency"], "left").alias("b").join(
        payments.alias("p"), (F.col("b.booking_key") == F.col("p.booking_key")) & in_time, "left")
    reported = then.select("venue_key", month("activity_date"), (F.col("amount") * F.col("usd_per_unit")).cast(exact).alias("reported"),
                           F.lit(None).cast(exact).alias("final"))
    final = takings.where(F.col("activity_date_local").isNotNull()).select(
        "venue_key", month("activity_date_local"), F.lit(None).cast(exact).alias("reported"), F.col("net_takings_usd").cast(exact).alias("final"))
    usd = lambda c: F.round(F.coalesce(F.sum(c), F.lit(0)), 2).cast("decimal(38,2)")
    sums = reported.unionByName(final).groupBy("venue_key", "month").agg(usd("reported").alias("reported_usd"), usd("final").alias("final_usd"))
    return sums.withColumn("change_usd", (F.col("final_usd") - F.col("reported_usd")).cast("decimal(38,2)"))
