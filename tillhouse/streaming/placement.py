"""Streaming payment placement.

Payments and states of bookings arrive as streams; a payment may arrive before its booking.
Both are aggregated by booking, and Spark keeps as its state the payments of each booking, its
venue and its activity date, all by source ids: the ledger's keys are made when it is read. A micro-batch thus works on the bookings it mentions and reads no
earlier payment or booking again.

The job writes the payments of these bookings as they now stand, in place of what earlier
batches wrote about the same bookings:

* ``placed``: the booking and its venue are known, so the payment is in the ledger and counts
  in the takings of the booking's venue and activity date. A late payment or a moved activity
  corrects its dates whenever it comes;
* ``held``: the booking has not come. These payments form the quarantine.

The output of a batch replaces what an earlier attempt at that batch wrote, and Spark restores
the state from before the batch, so a restart neither loses nor repeats a payment. Settlement
rows that repeat exactly count once, however far apart they arrive. There is no cutoff after
which a booking counts as missing, so the state keeps an entry for every booking. A booking
whose versions name different venues, an error that the key checks report, belongs to the
venue of its first version, and each of its payments is placed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import scoped_id, source_key
from tillhouse.functions.times import parse_instant, parse_wall, utc_to_local
from tillhouse.operators import staging
from tillhouse.operators.ledger import LEDGER_COLUMNS, ORPHAN_REASON, PAYMENT_COLUMNS
from tillhouse.sources.sinks import exists
from tillhouse.streaming.stateful import run_available

# A booking by its source ids, which take far less room than keys; a payment without a booking is on its own.
BOOKING = ["platform", "site_no", "booking_no", "alone"]
PAYMENT_SCHEMA = ("payment_no bigint, payment_type string, amount decimal(12,2), currency string, method string, memo string, "
                  "paid_at_utc timestamp_ntz")
EVENT_PAYMENT = f"struct<{PAYMENT_SCHEMA}, source_text string>"
STORED_SCHEMA = ("platform string, site_no bigint, booking_no bigint, alone bigint, "
                 f"{PAYMENT_SCHEMA}, venue_key string, activity_date_local date, status string, batch_id bigint")


def payment_events(movements: DataFrame, settlements: DataFrame, sites: DataFrame, versioned: str = "hopscotch",
                   snapshot: str = "apex") -> DataFrame:
    """Source payment rows as events of their booking; a payment without one is on its own."""
    mov = staging.stage_movements(movements.withColumn("row_hash", F.lit(None).cast("string")))
    # With the other fields of a payment, these texts tell whether two settlement rows are equal.
    sett = staging.stage_settlements(settlements.withColumn("row_hash", F.concat_ws("|", "settle_local", "instrument")), sites)

    def events(rows: DataFrame, platform: str, site: Column, booking: str, payment: str, memo: Column) -> DataFrame:
        found = site.isNotNull() & F.col(booking).isNotNull() if platform == snapshot else F.col(booking).isNotNull()
        return rows.select(
            F.lit(platform).alias("platform"), site.alias("site_no"), F.col(booking).alias("booking_no"), F.when(~found, F.col(payment)).alias("alone"),
            F.struct(F.col(payment), "payment_type", "amount", "currency", "method", memo, "paid_at_utc", "row_hash").cast(EVENT_PAYMENT).alias("payment"),
            F.lit(None).cast("int").alias("version_no"), F.lit(None).cast("bigint").alias("venue_no"), F.lit(None).cast("int").alias("activity_day"))

    return events(mov, versioned, F.lit(None).cast("bigint"), "reservation_key", "movement_key", F.col("memo")).unionByName(
        events(sett, snapshot, F.col("site_no"), "ticket_no", "settle_no", F.lit(None).cast("string")))


def booking_events(versions: DataFrame, tickets: DataFrame, operators: DataFrame, versioned: str = "hopscotch",
                   snapshot: str = "apex") -> DataFrame:
    """Reservation versions and tickets as events that tell a booking's venue and activity date."""
    zones = operators.select(F.col("operator_key").cast("bigint").alias("_op"), F.col("tz_name").alias("_tz"))
    reserved = versions.join(zones, F.col("operator_key").cast("bigint") == F.col("_op"), "left").select(
        F.lit(versioned).alias("platform"), F.lit(None).cast("bigint").alias("site_no"), F.col("reservation_key").cast("bigint").alias("booking_no"),
        F.col("version_seq").cast("int").alias("version_no"), F.col("operator_key").cast("bigint").alias("venue_no"),
        F.unix_date(F.to_date(utc_to_local(parse_instant("session_start_ts"), "_tz"))).alias("activity_day"))
    ticketed = tickets.select(
        F.lit(snapshot).alias("platform"), F.col("site_no").cast("bigint").alias("site_no"), F.col("ticket_no").cast("bigint").alias("booking_no"),
        F.lit(1).alias("version_no"), F.col("site_no").cast("bigint").alias("venue_no"), F.unix_date(F.to_date(parse_wall("session_local"))).alias("activity_day"))
    return reserved.unionByName(ticketed).select(
        "platform", "site_no", "booking_no", F.lit(None).cast("bigint").alias("alone"), F.lit(None).cast(EVENT_PAYMENT).alias("payment"),
        "version_no", "venue_no", "activity_day")


def by_booking(events: DataFrame) -> DataFrame:
    """What is known of each booking: whether it has come, its venue, its activity date and its payments.

    The date is that of the highest version that has one; of two rows of a version, the later date.
    """
    payment, is_booking = F.col("payment"), F.col("payment").isNull()
    return events.groupBy(*BOOKING).agg(
        F.max(is_booking).alias("known"),
        F.min(F.when(is_booking, F.struct("version_no", "venue_no"))).alias("first"),
        F.max(F.when(F.col("activity_day").isNotNull(), F.struct("version_no", "activity_day"))).alias("last"),
        F.collect_list(F.when(payment["source_text"].isNull(), payment)).alias("counted"),
        F.collect_set(F.when(payment["source_text"].isNotNull(), payment)).alias("distinct"))


class PaymentPlacement:
    """Outputs of the placement stream under one folder."""

    def __init__(self, spark: SparkSession, root: str, venues: DataFrame, versioned: str = "hopscotch", snapshot: str = "apex"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versioned, self.snapshot = versioned, snapshot
        self.venues = venues.select("platform", F.col("source_venue_id").cast("bigint").alias("venue_no"), "venue_key")
        self.zones = venues.select("venue_key", F.col("tz").alias("_tz"))
        self.currencies = venues.select("venue_key", "currency")

    def process(self, bookings: DataFrame, batch_id: int) -> None:
        """Store the payments of the bookings that one micro-batch mentions; safe to run again for the same batch id.

        As in the ledger built at once, a payment of a booking without a known venue is neither placed nor held.
        """
        payments = bookings.select(*BOOKING, "known", "first.venue_no", "last.activity_day", F.explode(F.concat("counted", "distinct")).alias("_p"))
        status = F.when(~F.col("known"), "held").when(F.col("venue_key").isNotNull(), "placed").otherwise("without venue")
        payments.join(F.broadcast(self.venues), ["platform", "venue_no"], "left").select(
            *BOOKING, "_p.*", "venue_key", F.date_from_unix_date("activity_day").alias("activity_date_local"), status.alias("status"),
        ).drop("source_text").write.mode("overwrite").parquet(f"{self.root}/payments/batch_id={batch_id}")

    def run(self, events: DataFrame, checkpoint: str) -> None:
        """Run the stream over everything available now, then stop."""
        run_available(by_booking(events), self.process, checkpoint)

    def _payments(self, status: str) -> DataFrame:
        """The payments of a status now: of each booking, those that the newest batch wrote."""
        if not exists(self.spark, f"{self.root}/payments"):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        newest = F.max("batch_id").over(Window.partitionBy(*BOOKING))
        return self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.root}/payments").withColumn("_newest", newest).where(
            (F.col("batch_id") == F.col("_newest")) & (F.col("status") == status))

    def _with_keys(self, payments: DataFrame) -> DataFrame:
        """Payments with their keys and source ids as the ledger writes them."""
        own = F.col("platform") == self.versioned

        def key(reserved: str, ticketed: str, number: str) -> Column:
            return F.when(own, source_key(self.versioned, reserved, number)).otherwise(source_key(self.snapshot, ticketed, number, scope="site_no"))

        def source_id(number: str) -> Column:
            return F.when(own, F.col(number).cast("string")).otherwise(scoped_id("site_no", number))

        return payments.withColumns({
            "payment_key": key("movement", "settlement", "payment_no"), "booking_key": key("reservation", "ticket", "booking_no"),
            "source_payment_id": source_id("payment_no"), "source_booking_id": source_id("booking_no")})

    def ledger(self) -> DataFrame:
        """Every placed payment, with the ledger's columns."""
        placed = self._with_keys(self._payments("placed")).join(F.broadcast(self.zones), "venue_key")
        return placed.withColumn("paid_at_local", utc_to_local("paid_at_utc", "_tz")).select(*LEDGER_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Payments still held after the last batch, with the quarantine's columns."""
        return self._with_keys(self._payments("held")).select(*PAYMENT_COLUMNS, F.lit(ORPHAN_REASON).alias("reason"))

    def venue_daily_takings(self, dim_fx_daily: DataFrame) -> DataFrame:
        """Net takings so far per venue and local activity date, in the venue's currency and at that day's rate."""
        total = self._payments("placed").groupBy("venue_key", "activity_date_local").agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(19,2)").alias("_net"))  # so that the product with a rate is exact
        rates = dim_fx_daily.select(F.col("rate_date").alias("activity_date_local"), "currency", "usd_per_unit")
        return total.join(self.currencies, "venue_key").join(rates, ["activity_date_local", "currency"], "left").select(
            "venue_key", "activity_date_local", F.col("_net").cast("decimal(22,2)").alias("net_takings"),
            (F.col("_net") * F.col("usd_per_unit")).cast("decimal(38,8)").alias("net_takings_usd"))
