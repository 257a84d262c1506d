"""Each check fires on a model mutated to break it, and clean tables pass every error check."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.operators import quality
from tillhouse.plans.model import CORE_TABLES, Model


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    m = Model.from_folder(spark, f"{data_dir}/sf0.001")
    stored = {name: df.cache() for name, df in m.core_tables().items()}
    for df in stored.values():
        df.count()
    return m.with_published(stored)


GROUP = {
    "dim_venue key unique": "key_uniqueness", "dim_customer key unique": "key_uniqueness",
    "fct_booking key unique": "key_uniqueness", "fct_booking_version key unique": "key_uniqueness",
    "fct_payment key unique": "key_uniqueness", "dim_fx_daily key unique": "key_uniqueness",
    "booking has venue": "referential", "booking has customer": "referential",
    "customer belongs to booking venue": "referential",
    "venue has timezone and currency": "required_value", "booking has local activity time": "required_value",
    "FX rate exists for every activity date": "required_value",
    "booked before activity": "time_order", "cancelled after booked": "time_order",
    "booking currency = venue currency": "currency_agreement",
    "payment currency = booking currency": "currency_agreement",
    "FX rate not stale (carried > 5 days)": "stale_rate",
    "versions numbered 1..n without gaps": "version_integrity",
    "exactly one current version per booking": "version_integrity",
    "current version status = booking status": "version_integrity",
    "cancelled bookings are never reinstated": "version_integrity",
    "collections positive, refunds negative": "payment_sign", "refunds do not exceed collections": "payment_sign",
    "apex: money collected = ticket value": "takings_vs_price",
    "hopscotch: live booking with no refund nets to price": "takings_vs_price",
    "no money lost between staging and core": "money_conservation",
}


class failures:
    """Failures of one check of a model, evaluating only that check's group."""

    def __init__(self, model):
        self.model = model

    def __getitem__(self, check: str) -> int:
        df = quality.check_groups(self.model)[GROUP[check]]
        return {r["check_name"]: r["failures"] for r in df.collect()}[check]


def test_clean_tables_pass_every_error_check(clean):
    got = {r["check_name"]: r["failures"] for r in quality.all_checks(clean).collect()}
    assert len(got) == 28
    assert all(v == 0 for k, v in got.items() if k not in {
        "payments quarantined (booking not in extract)", "customers with no usable email (cannot be matched)"})


def _mutated(clean, name, df):
    return clean.with_published({name: df})


def _first_key(df, key):
    return df.select(key).orderBy(key).first()[0]


@pytest.mark.parametrize("table,check", [
    ("dim_venue", "dim_venue key unique"), ("dim_customer", "dim_customer key unique"),
    ("fct_booking", "fct_booking key unique"), ("fct_booking_version", "fct_booking_version key unique"),
    ("fct_payment", "fct_payment key unique"), ("dim_fx_daily", "dim_fx_daily key unique"),
])
def test_repeated_row_fails_key_check(clean, table, check):
    df = getattr(clean, table)
    assert failures(_mutated(clean, table, df.unionByName(df.limit(1))))[check] == 1


def test_reference_checks(clean):
    b = clean.fct_booking
    venue = _first_key(b, "venue_key")
    got = failures(_mutated(clean, "dim_venue", clean.dim_venue.where(F.col("venue_key") != venue)))
    assert got["booking has venue"] > 0
    cust = _first_key(b, "customer_key")
    got = failures(_mutated(clean, "dim_customer", clean.dim_customer.where(F.col("customer_key") != cust)))
    assert got["booking has customer"] > 0
    moved = clean.dim_customer.withColumn(
        "venue_key", F.when(F.col("customer_key") == cust, F.lit("elsewhere")).otherwise(F.col("venue_key")))
    assert failures(_mutated(clean, "dim_customer", moved))["customer belongs to booking venue"] > 0


def test_required_values_and_time_order(clean):
    v = clean.dim_venue.withColumn("tz", F.when(F.col("platform") == "apex", F.lit(None)).otherwise(F.col("tz")))
    assert failures(_mutated(clean, "dim_venue", v))["venue has timezone and currency"] > 0
    key = _first_key(clean.fct_booking, "booking_key")
    hit = F.col("booking_key") == key
    b = clean.fct_booking.withColumn("activity_start_local", F.when(hit, F.lit(None)).otherwise(F.col("activity_start_local")))
    assert failures(_mutated(clean, "fct_booking", b))["booking has local activity time"] == 1
    late = clean.fct_booking.withColumn("booked_at_utc", F.when(hit, F.col("activity_start_utc") + F.expr("INTERVAL 1 HOUR"))
                                        .otherwise(F.col("booked_at_utc")))
    assert failures(_mutated(clean, "fct_booking", late))["booked before activity"] == 1
    early = clean.fct_booking.withColumn("cancelled_at_utc", F.when(hit, F.col("booked_at_utc") - F.expr("INTERVAL 1 HOUR"))
                                         .otherwise(F.col("cancelled_at_utc")))
    assert failures(_mutated(clean, "fct_booking", early))["cancelled after booked"] == 1


def test_currency_checks(clean):
    key = _first_key(clean.fct_booking, "booking_key")
    b = clean.fct_booking.withColumn("currency", F.when(F.col("booking_key") == key, F.lit("XXX")).otherwise(F.col("currency")))
    assert failures(_mutated(clean, "fct_booking", b))["booking currency = venue currency"] == 1
    pkey = _first_key(clean.fct_payment, "payment_key")
    p = clean.fct_payment.withColumn("currency", F.when(F.col("payment_key") == pkey, F.lit("XXX")).otherwise(F.col("currency")))
    assert failures(_mutated(clean, "fct_payment", p))["payment currency = booking currency"] == 1


def test_rate_checks(clean):
    m = clean.mart_booking_takings
    key = _first_key(m, "booking_key")
    assert failures(_mutated(clean, "mart_booking_takings", m.withColumn(
        "fx_rate", F.when(F.col("booking_key") == key, F.lit(None)).otherwise(F.col("fx_rate")))))[
        "FX rate exists for every activity date"] == 1
    fx = clean.dim_fx_daily
    six = fx.withColumn("published_on", F.when(F.col("currency") == "GBP", F.date_sub("rate_date", 6))
                        .otherwise(F.col("published_on")))
    five = fx.withColumn("published_on", F.when(F.col("currency") == "GBP", F.date_sub("rate_date", 5))
                         .otherwise(F.col("published_on")))
    name = "FX rate not stale (carried > 5 days)"
    assert failures(_mutated(clean, "dim_fx_daily", six))[name] > 0
    assert failures(_mutated(clean, "dim_fx_daily", five))[name] == 0


def test_version_checks(clean, spark):
    h = clean.fct_booking_version
    key = _first_key(h.where(F.col("version_no") == 2), "booking_key")
    hit = F.col("booking_key") == key
    renum = h.withColumn("version_no", F.when(hit & (F.col("version_no") == 2), F.lit(3)).otherwise(F.col("version_no")))
    assert failures(_mutated(clean, "fct_booking_version", renum))["versions numbered 1..n without gaps"] == 1
    two = h.withColumn("is_current", F.when(hit, F.lit(True)).otherwise(F.col("is_current")))
    assert failures(_mutated(clean, "fct_booking_version", two))["exactly one current version per booking"] == 1
    flip = h.withColumn("is_cancelled", F.when(hit & F.col("is_current"), ~F.col("is_cancelled"))
                        .otherwise(F.col("is_cancelled")))
    assert failures(_mutated(clean, "fct_booking_version", flip))["current version status = booking status"] == 1
    # Versions cancelled, live, live: two (cancelled, later live) pairs.
    rows = spark.createDataFrame([("b", 1, True), ("b", 2, False), ("b", 3, False)],
                                 "booking_key string, version_no int, is_cancelled boolean")
    odd = h.limit(0).unionByName(rows, allowMissingColumns=True)
    assert failures(_mutated(clean, "fct_booking_version", odd))["cancelled bookings are never reinstated"] == 2


def test_money_checks(clean):
    p = clean.fct_payment
    zero = p.limit(1).withColumn("payment_key", F.lit("z")).withColumn("amount", F.lit(Decimal("0.00")).cast("decimal(12,2)")) \
        .withColumn("payment_type", F.lit("collection"))
    assert failures(_mutated(clean, "fct_payment", p.unionByName(zero)))["collections positive, refunds negative"] == 1
    m = clean.mart_booking_takings
    key = _first_key(m, "booking_key")
    over = m.withColumn("refunded", F.when(F.col("booking_key") == key, F.col("collected") + 1).otherwise(F.col("refunded")))
    assert failures(_mutated(clean, "mart_booking_takings", over))["refunds do not exceed collections"] == 1
    apex = _first_key(m.where(F.col("platform") == "apex"), "booking_key")
    extra = m.withColumn("collected", F.when(F.col("booking_key") == apex, F.col("collected") + 1).otherwise(F.col("collected")))
    assert failures(_mutated(clean, "mart_booking_takings", extra))["apex: money collected = ticket value"] == 1
    live = _first_key(m.where((F.col("platform") == "hopscotch") & ~F.col("is_cancelled") & (F.col("refunded") == 0)),
                      "booking_key")
    more = m.withColumn("net_takings", F.when(F.col("booking_key") == live, F.col("net_takings") + 1)
                        .otherwise(F.col("net_takings")))
    assert failures(_mutated(clean, "mart_booking_takings", more))[
        "hopscotch: live booking with no refund nets to price"] == 1
    pkey = _first_key(p, "payment_key")
    assert failures(_mutated(clean, "fct_payment", p.where(F.col("payment_key") != pkey)))[
        "no money lost between staging and core"] == 1


def test_warnings_never_block_the_gate(clean):
    report = quality.quality_report(quality.all_checks(clean))
    assert report.where(F.col("severity") == "warn").count() == 2
    assert quality.quality_gate(report).first()["dq_status"] == "all error-level checks passed"


def test_gate_fails_with_the_failed_names(clean):
    df = clean.dim_venue
    report = quality.quality_report(quality.all_checks(_mutated(clean, "dim_venue", df.unionByName(df.limit(1)))))
    with pytest.raises(Exception, match="Data quality checks failed: dim_venue key unique"):
        quality.quality_gate(report).collect()


def test_core_table_list_is_complete(clean):
    assert set(clean.core_tables()) == set(CORE_TABLES)
