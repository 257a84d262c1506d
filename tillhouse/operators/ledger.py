"""Payments: one signed ledger, placement on bookings, the quarantine and takings per booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import scoped_id, source_key
from tillhouse.functions.times import parse_instant, parse_wall, utc_to_local
from tillhouse.operators.bookings import has_key

PAYMENT_COLUMNS = ["payment_key", "booking_key", "platform", "source_payment_id", "source_booking_id",
                   "payment_type", "amount", "currency", "method", "memo", "paid_at_utc"]
LEDGER_COLUMNS = ["payment_key", "booking_key", "venue_key", "platform", "source_payment_id", "payment_type",
                  "amount", "currency", "method", "memo", "paid_at_utc", "paid_at_local"]
ORPHAN_REASON = "booking not found in extract"


def conform_payments(staged_movements: DataFrame, staged_settlements: DataFrame, versioned: str = "hopscotch",
                     snapshot: str = "apex") -> DataFrame:
    """Movements and settlements as one signed ledger keyed by payment and booking.

    Payments come together by booking, as whoever places them needs it, while they still have
    their short source ids; the long keys are made afterwards.
    """
    stored = has_key(staged_movements) and has_key(staged_settlements)  # then they lie together already
    values = ["payment_type", "amount", "currency", "method"]
    carried = ["booking_key"] if stored else []
    payments = staged_movements.select(
        F.lit(versioned).alias("platform"), F.lit(None).cast("bigint").alias("_site"), F.col("reservation_key").alias("_booking"),
        F.col("movement_key").alias("_payment"), *values, "memo", "paid_at_utc", *carried).unionByName(staged_settlements.select(
            F.lit(snapshot).alias("platform"), F.col("site_no").alias("_site"), F.col("ticket_no").alias("_booking"),
            F.col("settle_no").alias("_payment"), *values, F.lit(None).cast("string").alias("memo"), "paid_at_utc", *carried))
    own = F.col("platform") == versioned

    def key(reserved: str, ticketed: str, number: str) -> Column:
        return F.when(own, source_key(versioned, reserved, number)).otherwise(source_key(snapshot, ticketed, number, scope="_site"))

    def source_id(number: str) -> Column:
        return F.when(own, F.col(number).cast("string")).otherwise(scoped_id("_site", number))

    booking_key = F.col("booking_key") if stored else key("reservation", "ticket", "_booking")
    return (payments if stored else payments.repartition(booking_key)).select(
        key("movement", "settlement", "_payment").alias("payment_key"), booking_key.alias("booking_key"), "platform",
        source_id("_payment").alias("source_payment_id"), source_id("_booking").alias("source_booking_id"), *values, "memo", "paid_at_utc")


def place_payments(payments: DataFrame, fct_booking: DataFrame, dim_venue: DataFrame) -> DataFrame:
    """Payments whose booking exists and whose booking's venue exists, with local payment time."""
    bookings = fct_booking.select("booking_key", "venue_key")
    venues = dim_venue.select("venue_key", F.col("tz").alias("_tz"))
    placed = payments.join(bookings, "booking_key").join(venues, "venue_key")
    return placed.select(*LEDGER_COLUMNS[:-1], utc_to_local("paid_at_utc", "_tz").alias("paid_at_local"))


def quarantine_orphans(payments: DataFrame, fct_booking: DataFrame, reason: str = ORPHAN_REASON) -> DataFrame:
    """Payments whose booking is not in the extract, NULL booking keys included, with a reason."""
    # Not an anti join, which Spark would move below the grouping of payments by booking.
    found = payments.join(fct_booking.select("booking_key", F.lit(True).alias("_found")), "booking_key", "left")
    return found.where(F.col("_found").isNull()).select(*PAYMENT_COLUMNS, F.lit(reason).alias("reason"))


def late_promotions(extracts: dict[str, DataFrame], fct_booking: DataFrame, dim_venue: DataFrame,
                    versioned: str = "hopscotch", snapshot: str = "apex") -> DataFrame:
    """Payments that were quarantined when they landed, and whether their booking released them later.

    Extracts land daily. A booking lands on its first extract date in ``reservation_feed`` or
    ``ticket_snapshots``, and after everything else if it is in neither. A payment lands the day
    after its date, and before everything else without one. It is held while its booking has not
    landed, so comparing the two days tells what re-checking the quarantine every day would do.
    """
    feed, states = extracts["reservation_feed"], extracts["ticket_snapshots"]
    ticket = source_key(snapshot, "ticket", "ticket_no", scope="site_no").alias("booking_key")
    reservation = source_key(versioned, "reservation", "reservation_key").alias("booking_key")
    landed = feed.select(reservation, "extract_date").unionByName(states.select(ticket, "extract_date")).groupBy(
        "booking_key").agg(F.min("extract_date").alias("_landed"))
    venues = dim_venue.select("venue_key", F.lit(True).alias("_venue")).distinct()
    bookings = fct_booking.select("booking_key", "venue_key").join(venues, "venue_key", "left").groupBy("booking_key").agg(
        F.coalesce(F.max("_venue"), F.lit(False)).alias("_has_venue")).join(landed, "booking_key", "left")
    payments = extracts["money_movements"].select(
        source_key(versioned, "movement", "movement_key").alias("payment_key"), reservation,
        F.to_date(parse_instant("moved_ts")).alias("_paid")).unionByName(extracts["settlements"].select(
            source_key(snapshot, "settlement", "settle_no", scope="site_no").alias("payment_key"), ticket,
            F.to_date(parse_wall("settle_local")).alias("_paid")))
    missing = F.col("_has_venue").isNull()
    early = F.coalesce(F.date_add("_paid", 1) < F.col("_landed"), F.lit(True))
    return payments.join(bookings, "booking_key", "left").where(missing | early).groupBy("payment_key").agg(
        F.max(F.coalesce("_has_venue", F.lit(False))).alias("promoted"), F.max(missing).alias("still_quarantined"))


def net_by_booking(fct_payment: DataFrame) -> DataFrame:
    """Per booking: money collected, money refunded (positive) and net of all amounts."""
    t = F.col("payment_type")
    return fct_payment.groupBy("booking_key").agg(
        F.sum(F.when(t == "collection", F.col("amount"))).cast("decimal(18,2)").alias("collected"),
        (-F.sum(F.when(t == "refund", F.col("amount")))).cast("decimal(18,2)").alias("refunded"),
        F.sum("amount").cast("decimal(18,2)").alias("net_takings"),
    )


def booking_takings(fct_booking: DataFrame, dim_venue: DataFrame, money: DataFrame, dim_fx_daily: DataFrame,
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """Net takings per booking in its own currency and in the quote currency.

    Money is dated by the booking's local activity date, never by the payment date, and
    converted at that day's rate without rounding. Unpaid bookings get zeros; a missing rate
    gives NULL. The ``carried`` columns of each booking are added at the end.
    """
    venues = dim_venue.select("venue_key", "venue_name", "is_test")
    rates = dim_fx_daily.select(
        F.col("rate_date").alias("activity_date_local"), "currency", F.col("usd_per_unit").alias("fx_rate"))
    b = fct_booking.select("booking_key", "platform", "venue_key", "activity_date_local", "is_cancelled", "currency", *carried)
    t = b.join(venues, "venue_key").join(money, "booking_key", "left").join(
        rates, ["activity_date_local", "currency"], "left")
    zero = F.lit(0).cast("decimal(18,2)")
    net = F.coalesce("net_takings", zero)
    return t.select(
        "booking_key", "platform", "venue_key", "venue_name", "is_test", "activity_date_local", "is_cancelled",
        "currency", F.coalesce("collected", zero).alias("collected"), F.coalesce("refunded", zero).alias("refunded"),
        net.alias("net_takings"), "fx_rate", (net * F.col("fx_rate")).alias("net_takings_usd"), *carried)
