"""Staging: type, tidy and deduplicate each extract.

Every job selects source columns by name and casts them to their types, so it works on the
typed Parquet extracts and on landed all-text tables alike. Casts are strict: a malformed
value fails the job. The lookup of a venue's zone and currency is a left join, so a record
of an unknown venue keeps NULL times rather than disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import source_key
from tillhouse.functions.money import minor_to_major, signed_by_direction, type_by_sign
from tillhouse.functions.text import clean_email, strip_spaces
from tillhouse.functions.times import local_to_utc, parse_instant, parse_wall, utc_to_local
from tillhouse.settings import PLACEHOLDER_EMAILS
from tillhouse.sources.extracts import EXPECTED_COLUMNS

VERSION_COLUMNS = [c for c, _ in EXPECTED_COLUMNS["reservation_versions"]]
SETTLEMENT_COLUMNS = [c for c, _ in EXPECTED_COLUMNS["settlements"]]


def row_hash(columns: list[str]):
    """MD5 of a row's source columns as JSON: the identity of a source row, NULLs included."""
    return F.md5(F.to_json(F.struct(*columns)))


def _carried(df: DataFrame, *names: str) -> list[str]:
    # A row hash or a booking key added before staging travels with the row.
    return [name for name in names or ("row_hash", "booking_key") if name in df.columns]


def by_booking(extracts: dict[str, DataFrame], buckets: int, versioned: str = "hopscotch", snapshot: str = "apex") -> dict[str, DataFrame]:
    """The extracts with the key of each version's, ticket's and payment's booking, and the rows of a booking together.

    Rows move typed and while they have only their short source ids; the long key is made afterwards.
    """
    reservation = source_key(versioned, "reservation", "reservation_key")
    ticket = source_key(snapshot, "ticket", "ticket_no", scope="site_no")
    keys = {"reservation_versions": reservation, "money_movements": reservation, "tickets": ticket, "settlements": ticket}
    return extracts | {
        name: extracts[name].select(*[F.col(c).cast(t).alias(c) for c, t in EXPECTED_COLUMNS[name]]).repartition(buckets, key).withColumn("booking_key", key)
        for name, key in keys.items()}


def drop_exact_duplicates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows equal in every listed column count once; NULLs compare equal.

    Rows sharing a key but differing anywhere else both stay, for the key checks to report.
    Lineage columns are left out of the comparison and out of the result.
    """
    return df.select(*columns).distinct()


def stage_operators(operators: DataFrame) -> DataFrame:
    """Versioned-source venues: trimmed name, boolean test flag."""
    return operators.select(
        F.col("operator_key").cast("bigint").alias("operator_key"),
        strip_spaces("trading_name").alias("venue_name"),
        F.col("vertical").cast("string").alias("vertical"),
        F.col("iso_country").cast("string").alias("country"),
        F.col("iso_currency").cast("string").alias("currency"),
        F.col("tz_name").cast("string").alias("tz"),
        F.col("is_sandbox").cast("boolean").alias("is_test"),
    )


def stage_sites(sites: DataFrame, vertical: str = "Go-karting") -> DataFrame:
    """Snapshot-source venues: every site has one fixed vertical; '1' marks a training site."""
    return sites.select(
        F.col("site_no").cast("bigint").alias("site_no"),
        strip_spaces("site_title").alias("venue_name"),
        F.lit(vertical).alias("vertical"),
        F.col("iso_country").cast("string").alias("country"),
        F.col("iso_currency").cast("string").alias("currency"),
        F.col("olson_tz").cast("string").alias("tz"),
        (F.col("is_training").cast("string") == "1").alias("is_test"),
    )


def stage_patrons(patrons: DataFrame, placeholders=PLACEHOLDER_EMAILS) -> DataFrame:
    """Versioned-source customer records with cleaned email and UTC registration time."""
    return patrons.select(
        F.col("patron_key").cast("bigint").alias("patron_key"),
        F.col("operator_key").cast("bigint").alias("operator_key"),
        F.col("contact_email").alias("email_raw"),
        clean_email("contact_email", placeholders).alias("email"),
        strip_spaces("given_name").alias("first_name"),
        strip_spaces("family_name").alias("last_name"),
        parse_instant("registered_ts").alias("registered_at_utc"),
    )


def _site_zones(sites: DataFrame) -> DataFrame:
    z = sites.select(F.col("site_no").cast("bigint").alias("_site"),
                     F.col("olson_tz").alias("_tz"), F.col("iso_currency").alias("_currency"))
    return z


def stage_profiles(profiles: DataFrame, sites: DataFrame, placeholders=PLACEHOLDER_EMAILS) -> DataFrame:
    """Snapshot-source customer records; the joining wall time is converted in the site zone."""
    p = profiles.join(_site_zones(sites), F.col("site_no").cast("bigint") == F.col("_site"), "left")
    joined = parse_wall("joined_local")
    return p.select(
        F.col("site_no").cast("bigint").alias("site_no"),
        F.col("profile_no").cast("bigint").alias("profile_no"),
        F.col("mail").alias("email_raw"),
        clean_email("mail", placeholders).alias("email"),
        strip_spaces("first").alias("first_name"),
        strip_spaces("surname").alias("last_name"),
        joined.alias("registered_at_local"),
        local_to_utc(joined, "_tz").alias("registered_at_utc"),
    )


def versioned_local_times(versions: DataFrame, operators: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct version rows with each instant as naive UTC and as the operator's wall clock.

    ``distinct`` tells that the given rows hold no exact repeats. Otherwise the versions of a reservation
    come together, so that what is worked out per reservation next has little or nothing to shuffle.
    """
    columns = VERSION_COLUMNS + _carried(versions, "booking_key")
    if distinct:
        d = versions.select(*columns)
    else:
        d = drop_exact_duplicates(versions if "booking_key" in columns else versions.repartition("reservation_key"), columns)
    zones = operators.select(F.col("operator_key").cast("bigint").alias("_op"), F.col("tz_name").alias("_tz"))
    d = d.join(zones, F.col("operator_key").cast("bigint") == F.col("_op"), "left")
    start, booked, valid = (parse_instant("session_start_ts"), parse_instant("booked_ts"),
                            parse_instant("valid_from_ts"))
    return d.select(
        "*",
        start.alias("activity_start_utc"), utc_to_local(start, "_tz").alias("activity_start_local"),
        booked.alias("booked_at_utc"), utc_to_local(booked, "_tz").alias("booked_at_local"),
        valid.alias("valid_from_utc"), utc_to_local(valid, "_tz").alias("valid_from_local"),
    )


def stage_versions(versions: DataFrame, operators: DataFrame, distinct: bool = False) -> DataFrame:
    """Reservation versions: deduplicated (unless they are ``distinct`` already), typed, gross price, both clocks."""
    d = versioned_local_times(versions, operators, distinct)
    net = F.col("price_net").cast("decimal(12,2)")
    tax = F.col("price_tax").cast("decimal(12,2)")
    return d.select(
        F.col("reservation_key").cast("bigint").alias("reservation_key"),
        F.col("version_seq").cast("int").alias("version_seq"),
        F.col("operator_key").cast("bigint").alias("operator_key"),
        F.col("patron_key").cast("bigint").alias("patron_key"),
        strip_spaces("offering").alias("product"),
        F.col("lifecycle"),
        (F.col("lifecycle") == "CANCELLED").alias("is_cancelled"),
        F.col("party_size").cast("int").alias("party_size"),
        net.alias("price_net"), tax.alias("price_tax"), (net + tax).alias("price_gross"),
        F.col("iso_currency").alias("currency"),
        "activity_start_utc", "booked_at_utc", "valid_from_utc",
        "activity_start_local", "booked_at_local", "valid_from_local",
        *_carried(d, "booking_key"),
    )


def stage_movements(movements: DataFrame) -> DataFrame:
    """Money movements as signed amounts; not deduplicated, no local time."""
    ptype, amount = signed_by_direction("direction", F.col("value").cast("decimal(12,2)"))
    return movements.select(
        F.col("movement_key").cast("bigint").alias("movement_key"),
        F.col("reservation_key").cast("bigint").alias("reservation_key"),
        ptype.alias("payment_type"),
        amount.alias("amount"),
        F.col("iso_currency").alias("currency"),
        F.lower("rail").alias("method"),
        F.col("memo"),
        parse_instant("moved_ts").alias("paid_at_utc"),
        *_carried(movements),
    )


def wall_times_to_utc(tickets: DataFrame, sites: DataFrame) -> DataFrame:
    """Tickets joined to their site zone, with each wall time read and converted to UTC."""
    t = tickets.join(_site_zones(sites), F.col("site_no").cast("bigint") == F.col("_site"), "left")
    opened, session, withdrawn = parse_wall("opened_local"), parse_wall("session_local"), parse_wall("withdrawn_local")
    return t.select(
        "*",
        opened.alias("booked_at_local"), local_to_utc(opened, "_tz").alias("booked_at_utc"),
        session.alias("activity_start_local"), local_to_utc(session, "_tz").alias("activity_start_utc"),
        withdrawn.alias("cancelled_at_local"), local_to_utc(withdrawn, "_tz").alias("cancelled_at_utc"),
    )


def stage_tickets(tickets: DataFrame, sites: DataFrame) -> DataFrame:
    """Tickets: typed, price in major units, the site's currency, both clocks."""
    t = wall_times_to_utc(tickets, sites)
    return t.select(
        F.col("site_no").cast("bigint").alias("site_no"),
        F.col("ticket_no").cast("bigint").alias("ticket_no"),
        F.col("profile_no").cast("bigint").alias("profile_no"),
        strip_spaces("product_label").alias("product"),
        F.col("outcome"),
        (F.col("outcome") == "WITHDRAWN").alias("is_cancelled"),
        F.col("head_count").cast("int").alias("party_size"),
        minor_to_major(F.col("gross_minor").cast("bigint")).alias("price_gross"),
        F.col("_currency").alias("currency"),
        "activity_start_local", "booked_at_local", "cancelled_at_local",
        "activity_start_utc", "booked_at_utc", "cancelled_at_utc",
        *_carried(t, "booking_key"),
    )


def stage_settlements(settlements: DataFrame, sites: DataFrame) -> DataFrame:
    """Settlements: deduplicated, classified by sign, the site's currency, both clocks.

    Rows that carry a row hash are left for the consumer to deduplicate by it.
    """
    d = settlements if _carried(settlements, "row_hash") else drop_exact_duplicates(
        settlements, SETTLEMENT_COLUMNS + _carried(settlements, "booking_key"))
    d = d.join(_site_zones(sites), F.col("site_no").cast("bigint") == F.col("_site"), "left")
    amount = F.col("settle_value").cast("decimal(12,2)")
    paid = parse_wall("settle_local")
    return d.select(
        F.col("site_no").cast("bigint").alias("site_no"),
        F.col("settle_no").cast("bigint").alias("settle_no"),
        F.col("ticket_no").cast("bigint").alias("ticket_no"),
        type_by_sign(amount).alias("payment_type"),
        amount.alias("amount"),
        F.col("_currency").alias("currency"),
        F.lower("instrument").alias("method"),
        paid.alias("paid_at_local"),
        local_to_utc(paid, "_tz").alias("paid_at_utc"),
        *_carried(d),
    )


def stage_rates(rates: DataFrame, quote: str = "USD") -> DataFrame:
    """Published rates quoted in one currency, as (rate_date, currency, usd_per_unit)."""
    return rates.where(F.col("quote_ccy") == quote).select(
        F.col("as_of").cast("date").alias("rate_date"),
        F.col("base_ccy").alias("currency"),
        F.col("usd_per_unit").cast("decimal(18,6)").alias("usd_per_unit"),
    )


def dedup_audit(extracts: dict[str, DataFrame], staged: dict[str, DataFrame]) -> DataFrame:
    """Raw and staged row counts of the transaction extracts; the difference is duplicates removed.

    Each side is one count aggregate; the pairs are stacked, never cross joined.
    """
    labels = {"reservation_versions": "hopscotch_reservation_versions",
              "money_movements": "hopscotch_money_movements",
              "tickets": "apex_tickets", "settlements": "apex_settlements"}
    parts = []
    for name, label in labels.items():
        raw_n = extracts[name].select(F.lit(1).alias("_raw"), F.lit(0).alias("_staged"))
        staged_n = staged[name].select(F.lit(0).alias("_raw"), F.lit(1).alias("_staged"))
        parts.append(raw_n.unionByName(staged_n).agg(
            F.lit(label).alias("tbl"), F.sum("_raw").cast("bigint").alias("raw_rows"),
            F.sum("_staged").cast("bigint").alias("staged_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
