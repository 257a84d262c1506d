"""Bookings: type-2 version history and one current-state row per booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import packed, scoped_id, source_key, unpacked

HISTORY_COLUMNS = ["booking_key", "version_no", "valid_from_utc", "valid_to_utc", "is_current", "is_cancelled",
                   "party_size", "price_gross", "currency", "is_inferred"]
BOOKING_COLUMNS = ["booking_key", "platform", "venue_key", "customer_key", "source_booking_id", "product",
                   "party_size", "price_gross", "currency", "booked_at_utc", "booked_at_local",
                   "activity_start_utc", "activity_start_local", "is_cancelled", "cancelled_at_utc",
                   "cancelled_at_local", "version_count"]


def has_key(staged: DataFrame) -> bool:
    """Whether rows have their booking's key, as stored ones do, which lie together by it."""
    return "booking_key" in staged.columns


def real_versions(staged_versions: DataFrame, versioned: str = "hopscotch", together: bool = False) -> DataFrame:
    """Versioned-source history rows, before validity intervals.

    ``together`` brings the rows of a booking together while they have their short source ids.
    """
    stored = has_key(staged_versions)
    key = F.col("booking_key") if stored else source_key(versioned, "reservation", "reservation_key")
    return (staged_versions.repartition(key) if together and not stored else staged_versions).select(
        key.alias("booking_key"),
        F.col("version_seq").alias("version_no"),
        "valid_from_utc", "is_cancelled", "party_size",
        F.col("price_gross").cast("decimal(13,2)").alias("price_gross"),
        "currency", F.lit(False).alias("is_inferred"))


def infer_ticket_versions(staged_tickets: DataFrame, snapshot: str = "apex", together: bool = False) -> DataFrame:
    """History of snapshot tickets: live version 1 at opening, cancelled version 2 at withdrawal.

    One scan: each ticket yields an array of its versions, which is exploded. ``together`` is as in ``real_versions``.
    """
    v1 = F.struct(F.lit(1).alias("version_no"), F.col("booked_at_utc").alias("valid_from_utc"),
                  F.lit(False).alias("is_cancelled"))
    v2 = F.struct(F.lit(2).alias("version_no"), F.col("cancelled_at_utc").alias("valid_from_utc"),
                  F.lit(True).alias("is_cancelled"))
    versions = F.when(F.col("is_cancelled"), F.array(v1, v2)).otherwise(F.array(v1))
    stored = has_key(staged_tickets)
    key = F.col("booking_key") if stored else source_key(snapshot, "ticket", "ticket_no", scope="site_no")
    return (staged_tickets.repartition(key) if together and not stored else staged_tickets).select(
        key.alias("booking_key"),
        F.explode(versions).alias("_v"), "party_size", "price_gross", "currency",
    ).select("booking_key", "_v.version_no", "_v.valid_from_utc", "_v.is_cancelled", "party_size",
             "price_gross", "currency", F.lit(True).alias("is_inferred"))


def build_history(versions: DataFrame) -> DataFrame:
    """Close each version when the next one by version number starts; the open one is current.

    Ties on version number are broken on the row's content so that the result does not
    depend on input order.
    """
    w = Window.partitionBy("booking_key").orderBy(
        "version_no", F.col("valid_from_utc").asc_nulls_last(), "is_cancelled", "party_size", "price_gross",
        "currency")
    nxt = F.lead("valid_from_utc").over(w)
    return versions.select(
        "booking_key", F.col("version_no").cast("int").alias("version_no"), "valid_from_utc",
        nxt.alias("valid_to_utc"), nxt.isNull().alias("is_current"), "is_cancelled", "party_size",
        F.col("price_gross").cast("decimal(13,2)").alias("price_gross"), "currency", "is_inferred")


def _latest(value: str, order: Column) -> Column:
    """Value of the highest version whose value is not NULL; ties broken by the value."""
    v = F.col(value)
    return F.max(F.when(v.isNotNull(), F.struct(order.alias("o"), v.alias("v"))))["v"].alias(value)


def latest_reservation_state(staged_versions: DataFrame, versioned: str = "hopscotch") -> DataFrame:
    """Current state of each reservation from its versions, one aggregate per reservation.

    Each attribute comes from the highest version where it is not NULL; booking time is any
    version's (they agree); cancellation time is the earliest cancelled version's. The
    grouping also holds venue and customer, so a reservation that moved yields two rows,
    which the key check reports. The aggregate combines partially before the shuffle. Bookings
    have their source ids here, which are shorter than keys.
    """
    seq = F.col("version_seq")
    cancelled = F.col("is_cancelled")
    key = ["booking_key"] if has_key(staged_versions) else []
    state = staged_versions.groupBy(*key, "reservation_key", "operator_key", "patron_key").agg(
        _latest("product", seq), _latest("party_size", seq), _latest("price_gross", seq),
        _latest("currency", seq),
        F.min("booked_at_utc").alias("booked_at_utc"), F.min("booked_at_local").alias("booked_at_local"),
        _latest("activity_start_utc", seq), _latest("activity_start_local", seq), _latest("is_cancelled", seq),
        F.min(F.when(cancelled, F.col("valid_from_utc"))).alias("cancelled_at_utc"),
        F.min(F.when(cancelled, F.col("valid_from_local"))).alias("cancelled_at_local"),
        F.count(F.lit(1)).alias("version_count"),
    )
    return state.select(
        F.lit(versioned).alias("platform"), F.lit(None).cast("bigint").alias("_site"), F.col("reservation_key").alias("_booking"),
        F.col("operator_key").alias("_venue"), F.col("patron_key").alias("_customer"),
        "product", "party_size", F.col("price_gross").cast("decimal(13,2)").alias("price_gross"), "currency",
        "booked_at_utc", "booked_at_local", "activity_start_utc", "activity_start_local", "is_cancelled",
        "cancelled_at_utc", "cancelled_at_local", "version_count", *[F.col(c).alias("_key") for c in key])


def ticket_bookings(staged_tickets: DataFrame, snapshot: str = "apex") -> DataFrame:
    """Current state of each snapshot ticket; a withdrawn ticket counts two versions."""
    return staged_tickets.select(
        F.lit(snapshot).alias("platform"), F.col("site_no").alias("_site"), F.col("ticket_no").alias("_booking"),
        F.col("site_no").alias("_venue"), F.col("profile_no").alias("_customer"),
        "product", "party_size", F.col("price_gross").cast("decimal(13,2)").alias("price_gross"), "currency",
        "booked_at_utc", "booked_at_local", "activity_start_utc", "activity_start_local", "is_cancelled",
        "cancelled_at_utc", "cancelled_at_local",
        F.when(F.col("is_cancelled"), F.lit(2)).otherwise(F.lit(1)).cast("bigint").alias("version_count"),
        *([F.col("booking_key").alias("_key")] if has_key(staged_tickets) else []))


def _keys(versioned: str, snapshot: str) -> dict[str, Column]:
    """The keys and the source id of a booking that has its source ids."""
    own = F.col("platform") == versioned
    return {
        "booking_key": F.when(own, source_key(versioned, "reservation", "_booking")).otherwise(source_key(snapshot, "ticket", "_booking", scope="_site")),
        "venue_key": F.when(own, source_key(versioned, "operator", "_venue")).otherwise(source_key(snapshot, "site", "_venue")),
        "customer_key": F.when(own, source_key(versioned, "patron", "_customer")).otherwise(source_key(snapshot, "profile", "_customer", scope="_site")),
        "source_booking_id": F.when(own, F.col("_booking").cast("string")).otherwise(scoped_id("_site", "_booking"))}


def _keyed(reservations: DataFrame, tickets: DataFrame) -> bool:
    """Whether both platforms' bookings come from stored rows, which lie together by the key that they have."""
    return "_key" in reservations.columns and "_key" in tickets.columns


def conform_bookings(reservations: DataFrame, tickets: DataFrame, versioned: str = "hopscotch", snapshot: str = "apex") -> DataFrame:
    """Both platforms' bookings with local activity date and lead time.

    Lead time is the difference of local calendar dates, so a booking at 23:50 for 00:10 the
    next day has a lead time of one day.
    """
    keys = _keys(versioned, snapshot)
    if _keyed(reservations, tickets):
        keys["booking_key"] = F.col("_key")
    return _conformed(reservations.unionByName(tickets, allowMissingColumns=True), keys)


def _conformed(bookings: DataFrame, keys: dict[str, Column], *carried: str) -> DataFrame:
    activity_date = F.to_date("activity_start_local")
    return bookings.select(
        *[keys[c].alias(c) if c in keys else c for c in BOOKING_COLUMNS], *carried,
        activity_date.alias("activity_date_local"),
        F.datediff(activity_date, F.to_date("booked_at_local")).cast("bigint").alias("lead_time_days"))


def matched_bookings(reservations: DataFrame, tickets: DataFrame, dim_customer: DataFrame, versioned: str = "hopscotch",
                     snapshot: str = "apex") -> DataFrame:
    """Both platforms' bookings with the person behind each booking's customer record, together by booking.

    Bookings meet the customers, and then each other, with their short source ids; the long keys are made last.
    Those that lie together by their key stay there, and only their ids go to the customers to fetch the person.
    """
    keys = _keys(versioned, snapshot)
    people = dim_customer.select(F.col("customer_key").alias("_customer_key"), "person_key")
    if _keyed(reservations, tickets):
        known = reservations.unionByName(tickets)
        ids = ["platform", "_site", "_booking", "_customer"]
        asked = known.select("_key", *ids).distinct().select(*ids).repartition(keys["customer_key"])
        found = asked.join(people, keys["customer_key"] == F.col("_customer_key")).select(*ids, packed("person_key").alias("_person"))
        found = found.repartition(keys["booking_key"]).select(
            keys["booking_key"].alias("_asked"), F.col("_customer").alias("_who"), unpacked("_person").alias("person_key"))
        # The customer is not compared by plain equality, which would be a second join key and need both sides shuffled by it.
        same = (F.col("_key") == F.col("_asked")) & (F.col("_customer").bitwiseXOR(F.col("_who")) == 0)
        return _conformed(known.join(found, same, "left"), keys | {"booking_key": F.col("_key")}, "person_key")
    known = reservations.unionByName(tickets, allowMissingColumns=True).repartition(keys["customer_key"]).join(people, keys["customer_key"] == F.col("_customer_key"), "left")
    return _conformed(known.drop("_customer_key").repartition(keys["booking_key"]), keys, "person_key")
