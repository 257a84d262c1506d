"""Monitoring jobs: tenant freshness, volume anomalies, money reconciliation and quarantine age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import source_key
from tillhouse.functions.times import utc_instant, utc_to_local


def _whole_units_between(start: str, end, seconds_per_unit: int):
    secs = F.timestamp_diff("SECOND", F.col(start), end)
    return F.floor(secs / F.lit(seconds_per_unit)).cast("bigint")


def tenant_freshness(dim_venue: DataFrame, staged_versions: DataFrame, staged_tickets: DataFrame,
                     fct_payment: DataFrame, now: dt.datetime, versioned: str = "hopscotch",
                     snapshot: str = "apex") -> DataFrame:
    """Per venue, the latest event in its extracts and the whole hours since then.

    Events are version writes, ticket openings and withdrawals, and payments (counted for the
    venue of their booking). Each source is reduced to one maximum per venue before the
    stack, so the final join sees one row per venue and source.
    """
    events = [
        staged_versions.select(source_key(versioned, "operator", "operator_key").alias("venue_key"),
                               F.col("valid_from_utc").alias("_t")),
        staged_tickets.select(source_key(snapshot, "site", "site_no").alias("venue_key"),
                              F.greatest("booked_at_utc", "cancelled_at_utc").alias("_t")),
        fct_payment.select("venue_key", F.col("paid_at_utc").alias("_t")),
    ]
    latest = None
    for e in events:
        m = e.groupBy("venue_key").agg(F.max("_t").alias("_t"))
        latest = m if latest is None else latest.unionByName(m)
    latest = latest.groupBy("venue_key").agg(F.max("_t").alias("last_event_utc"))
    t = utc_instant(now)
    return dim_venue.select("venue_key").join(latest, "venue_key", "left").select(
        "venue_key", "last_event_utc", _whole_units_between("last_event_utc", t, 3600).alias("hours_since"))


def quarantine_size_and_age(orphan_payments: DataFrame, now: dt.datetime) -> DataFrame:
    """Count, money and age of unplaced payments per platform."""
    t = utc_instant(now)
    g = orphan_payments.groupBy("platform").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount_total"),
        F.min("paid_at_utc").alias("oldest_paid_at_utc"))
    return g.select("platform", "payments", "amount_total", "oldest_paid_at_utc",
                    _whole_units_between("oldest_paid_at_utc", t, 86400).alias("max_age_days"))


def daily_money_reconciliation(all_payments: DataFrame, fct_booking: DataFrame, dim_venue: DataFrame,
                               fct_payment: DataFrame, orphan_payments: DataFrame) -> DataFrame:
    """Money per venue and local payment date: staged sources against ledger plus quarantine.

    Orphans belong to no venue and are dated in UTC. The three sides are stacked and summed
    in one aggregate, so no join between them is needed and a NULL venue is its own group.
    """
    venues = dim_venue.select("venue_key", F.col("tz").alias("_tz"))
    attributed = all_payments.join(fct_booking.select("booking_key", "venue_key"), "booking_key", "left").join(
        venues, "venue_key", "left")
    src_date = F.when(F.col("venue_key").isNull(), F.to_date("paid_at_utc")).otherwise(
        F.to_date(utc_to_local("paid_at_utc", "_tz")))
    zero = F.lit(0).cast("decimal(12,2)")
    sides = [
        attributed.select("venue_key", src_date.alias("pay_date"), F.col("amount").alias("_s"),
                          zero.alias("_l"), zero.alias("_q")),
        fct_payment.select("venue_key", F.to_date("paid_at_local").alias("pay_date"), zero.alias("_s"),
                           F.col("amount").alias("_l"), zero.alias("_q")),
        orphan_payments.select(F.lit(None).cast("string").alias("venue_key"), F.to_date("paid_at_utc").alias("pay_date"),
                               zero.alias("_s"), zero.alias("_l"), F.col("amount").alias("_q")),
    ]
    stacked = sides[0].unionByName(sides[1]).unionByName(sides[2])
    g = stacked.groupBy("venue_key", "pay_date").agg(
        F.coalesce(F.sum("_s"), zero).cast("decimal(22,2)").alias("source_total"),
        F.coalesce(F.sum("_l"), zero).cast("decimal(22,2)").alias("ledger_total"),
        F.coalesce(F.sum("_q"), zero).cast("decimal(22,2)").alias("quarantine_total"))
    return g.withColumn("difference", (F.col("source_total") - F.col("ledger_total") - F.col("quarantine_total"))
                        .cast("decimal(22,2)"))


def daily_volume_anomalies(fct_booking: DataFrame, window_days: int = 28, low: float = 0.25,
                           high: float = 4.0) -> DataFrame:
    """Venue-days whose new-booking count departs strongly from the mean of the preceding days.

    Counts are zero-filled between each venue's first and last booking date; the window runs
    per venue over its days, after the bookings are reduced to daily counts.
    """
    daily = fct_booking.groupBy("venue_key", F.to_date("booked_at_local").alias("booking_date")).agg(
        F.count(F.lit(1)).alias("_n")).where(F.col("booking_date").isNotNull())
    spans = daily.groupBy("venue_key").agg(F.min("booking_date").alias("lo"), F.max("booking_date").alias("hi"))
    days = spans.select("venue_key", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("booking_date"))
    filled = days.join(daily, ["venue_key", "booking_date"], "left").withColumn(
        "bookings", F.coalesce("_n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("venue_key").orderBy("booking_date").rowsBetween(-window_days, -1)
    scored = filled.select("venue_key", "booking_date", "bookings", F.avg("bookings").over(w).alias("baseline"))
    scored = scored.withColumn("ratio", F.when(F.col("baseline") != 0, F.col("bookings") / F.col("baseline")))
    return scored.where((F.col("ratio") < low) | (F.col("ratio") > high))
