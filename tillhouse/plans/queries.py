"""Query entry points: each takes a Spark session and a folder of extracts and returns a DataFrame.

These are the jobs a data team runs against one set of extracts. Each builds the model
lazily over the folder and returns the plan of its answer; nothing is collected except
small, bounded values (the rate calendar's two bounds, the names of failed checks).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import scoped_id
from tillhouse.operators import (analytics, estimates, ledger, matching, monitoring, privacy, quality, restatement,
                                 visitors)
from tillhouse.plans.model import STAGED_TABLES, Model
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import warehouse_folder
from tillhouse.settings import Settings
from tillhouse.sources.extracts import read_extracts


def _model(spark: SparkSession, folder: str, settings: Settings | None = None) -> Model:
    return Model.from_folder(spark, folder, settings)


def _warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse whose tables the jobs replace."""
    return Warehouse(spark, warehouse_folder(spark))


def _replaced(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Replaces the named tables of the warehouse and returns the last one, read back."""
    return getattr(_warehouse(spark).replace(_model(spark, folder), *names), names[-1])


# Core tables: each job replaces its table in the warehouse

def venue_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One venue table from both platforms' venue lists, with collision-free keys."""
    return _replaced(spark, folder, "dim_venue")


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records of both platforms with cleaned email and a person key linking shared emails."""
    return _replaced(spark, folder, "dim_customer")


def person_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per matched person: email, how matched, record count and platform count."""
    return _replaced(spark, folder, "dim_person")


def daily_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Published rates densified to every calendar day per currency, plus the quote currency at 1."""
    return _replaced(spark, folder, "dim_fx_daily")


def booking_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history: real reservation versions and inferred ticket versions with validity intervals."""
    return _replaced(spark, folder, "fct_booking_version")


def booking_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """One row per booking with its latest state, both clocks, activity date, lead time and person."""
    return _replaced(spark, folder, "fct_booking")


def payment_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Signed payments placed on existing bookings and venues, with both clocks; the rest go to the quarantine."""
    return _replaced(spark, folder, "orphan_payments", "fct_payment")


def orphan_payment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose booking is not in the extract, kept with a reason."""
    return _replaced(spark, folder, "orphan_payments")


def late_orphan_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Payments ever held because they landed before their booking, and whether they were placed later.

    Replaces the ledger and the quarantine with their state after the last landing day.
    """
    m = _model(spark, folder)
    feeds = read_extracts(spark, folder, ("reservation_feed", "ticket_snapshots"))
    _warehouse(spark).replace(m, "orphan_payments", "fct_payment")
    return ledger.late_promotions({**m.extracts, **feeds}, m.unmatched_bookings, m.dim_venue,
                                  m.settings.versioned_platform, m.settings.snapshot_platform)


def net_by_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Collected, refunded and net money per booking with placed payments."""
    return _model(spark, folder).net_by_booking


def booking_takings(spark: SparkSession, folder: str) -> DataFrame:
    """Net takings per booking in its currency and in USD at its activity date's rate."""
    return _replaced(spark, folder, "mart_booking_takings")


# Answers


def repeat_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """People by the month of their first visit: how many return in later months, and what they bring in."""
    visits = _model(spark, folder).takings_with("person_key")
    return visitors.return_cohorts(visits.where("not is_test and not is_cancelled and activity_date_local is not null and person_key is not null"))


def month_close_restatement(spark: SparkSession, folder: str, closing_day: int = 5) -> DataFrame:
    """Each venue's monthly takings as first reported, as they stand now, and the change in between."""
    m = _model(spark, folder)
    platforms = m.settings.versioned_platform, m.settings.snapshot_platform
    feeds = read_extracts(spark, folder, ("reservation_feed", "ticket_snapshots"))
    bookings = m.unmatched_bookings.select("booking_key", "venue_key", "currency").join(
        m.dim_venue.where(~F.col("is_test")).select("venue_key", "tz"), "venue_key")
    return restatement.month_restatement(
        m.mart_booking_takings.where(~F.col("is_test")), bookings, restatement.landed_dates(*feeds.values(), bookings, *platforms),
        restatement.landed_payments(m.staged_movements, m.staged_settlements, *platforms), m.dim_fx_daily, closing_day)


# Checks

def key_uniqueness_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per core table key."""
    m = _model(spark, folder)
    return quality.key_uniqueness_checks(m.dim_venue, m.dim_customer, m.fct_booking, m.fct_booking_version,
                                         m.fct_payment, m.dim_fx_daily)


def referential_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings without venue or customer, and customers of another venue."""
    m = _model(spark, folder)
    return quality.referential_checks(m.fct_booking, m.dim_venue, m.dim_customer)


def required_value_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Venues without zone or currency, bookings without both clocks, bookings without a rate."""
    m = _model(spark, folder)
    return quality.required_value_checks(m.dim_venue, m.fct_booking, m.mart_booking_takings)


def time_order_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings made after the activity or cancelled before being made."""
    return quality.time_order_checks(_model(spark, folder).unmatched_bookings)


def currency_agreement_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings in another currency than their venue, payments than their booking."""
    m = _model(spark, folder)
    return quality.currency_agreement_checks(m.fct_booking, m.dim_venue, m.fct_payment)


def stale_rate_check(spark: SparkSession, folder: str, limit_days: int = 5) -> DataFrame:
    """Daily rates carried forward longer than the staleness limit."""
    return quality.stale_rate_check(_model(spark, folder).dim_fx_daily, limit_days)


def version_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in version numbers, current-version count and status, reinstatements."""
    m = _model(spark, folder)
    return quality.version_integrity_checks(m.fct_booking_version, m.unmatched_bookings)


def payment_sign_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Wrongly signed payments and bookings refunded more than collected."""
    m = _model(spark, folder)
    return quality.payment_sign_checks(m.fct_payment, m.mart_booking_takings)


def takings_vs_price_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket collections against price, live unrefunded reservations against price."""
    m = _model(spark, folder)
    s = m.settings
    return quality.takings_vs_price_checks(m.mart_booking_takings, m.fct_booking, s.versioned_platform,
                                           s.snapshot_platform)


def money_conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether staged money equals ledger plus quarantine."""
    m = _model(spark, folder)
    return quality.money_conservation_check(m.staged_movements, m.staged_settlements, m.fct_payment,
                                            m.orphan_payments)


def warning_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined payments and customers without a usable email."""
    m = _model(spark, folder)
    return quality.warning_checks(m.orphan_payments, m.dim_customer)


# Build, report, gate and exports

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 28 checks with a status, after publishing the model; writes the dq results table."""
    wh = _warehouse(spark)
    published = wh.publish_core(_model(spark, folder))
    return wh.write_report(published)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The pass message, or a failing job naming the failed error-level checks."""
    return quality.quality_gate(quality_report(spark, folder))


def warehouse_rebuild(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Full rebuild from the nine extracts; returns the quality report of the build."""
    return _warehouse(spark).rebuild(folder, year)


def raw_extract_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the nine extracts as raw text tables with lineage; rows per raw table."""
    return _warehouse(spark).land(folder)


def row_census(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every core table and the quarantine after a build."""
    wh = _warehouse(spark)
    return wh.row_census(wh.publish_core(_model(spark, folder)))


def answers_export(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Write the four answers as headed CSV once the gate passes; rows per answer."""
    wh = _warehouse(spark)
    published = wh.publish_core(_model(spark, folder))
    wh.gate(wh.write_report(published))
    return wh.export_answers(published, year)


def staging_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the nine typed and cleaned staging tables; their rows and natural keys."""
    wh = _warehouse(spark)
    return wh.staged_census(wh.replace(_model(spark, folder), *STAGED_TABLES))


def staging_dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw against staged row counts of the four transaction extracts."""
    from tillhouse.operators.staging import dedup_audit
    m = _model(spark, folder)
    return dedup_audit(m.extracts, {"reservation_versions": m.staged_versions, "money_movements": m.staged_movements,
                                    "tickets": m.staged_tickets, "settlements": m.staged_settlements})


# Staging steps on their own

def clean_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer email of both platforms, raw and cleaned."""
    m = _model(spark, folder)
    s = m.settings
    pat = m.staged_patrons.select(F.lit(s.versioned_platform).alias("platform"),
                                  F.col("patron_key").cast("string").alias("source_customer_id"), "email_raw", "email")
    pro = m.staged_profiles.select(F.lit(s.snapshot_platform).alias("platform"),
                                   scoped_id("site_no", "profile_no").alias("source_customer_id"), "email_raw", "email")
    return pat.unionByName(pro)


def venue_local_times(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reservation versions with each instant in UTC and in the operator's wall clock."""
    from tillhouse.operators.staging import versioned_local_times
    m = _model(spark, folder)
    d = versioned_local_times(m.extracts["reservation_versions"], m.extracts["operators"])
    return d.select(F.col("reservation_key").cast("bigint").alias("reservation_key"),
                    F.col("version_seq").cast("int").alias("version_seq"), "activity_start_utc", "activity_start_local",
                    "booked_at_utc", "booked_at_local", "valid_from_utc", "valid_from_local")


def wall_clock_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket wall times read in the site zone and converted to UTC."""
    from tillhouse.operators.staging import wall_times_to_utc
    m = _model(spark, folder)
    t = wall_times_to_utc(m.extracts["tickets"], m.extracts["sites"])
    return t.select(F.col("site_no").cast("bigint").alias("site_no"), F.col("ticket_no").cast("bigint").alias("ticket_no"),
                    "booked_at_local", "booked_at_utc", "activity_start_local", "activity_start_utc",
                    "cancelled_at_local", "cancelled_at_utc")


def parse_iso_instants(spark: SparkSession, folder: str) -> DataFrame:
    """Movement instants as naive UTC timestamps, offsets honoured."""
    return _model(spark, folder).staged_movements.select("movement_key", "paid_at_utc")


def exact_duplicate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Settlements with exact repeats counted once; same-key rows that differ both stay."""
    from tillhouse.operators.staging import SETTLEMENT_COLUMNS, drop_exact_duplicates
    return drop_exact_duplicates(_model(spark, folder).extracts["settlements"], SETTLEMENT_COLUMNS)


def minor_units_to_major(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket prices converted from minor to major units."""
    return _model(spark, folder).staged_tickets.select("site_no", "ticket_no", "price_gross")


def signed_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Movements as signed amounts with a payment type."""
    return _model(spark, folder).staged_movements.select("movement_key", "reservation_key", "payment_type", "amount",
                                                         "currency", "method")


def settlement_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct settlements classified as collections or refunds, with the site currency."""
    return _model(spark, folder).staged_settlements.select("site_no", "settle_no", "ticket_no", "payment_type",
                                                           "amount", "currency", "method")


def staged_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Published rates quoted in USD, typed."""
    return _model(spark, folder).staged_rates


def staged_operators_and_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Both platforms' venue lists, typed and tidied, before keys are added."""
    m = _model(spark, folder)
    s = m.settings
    cols = ["venue_name", "vertical", "currency", "tz", "is_test"]
    ops = m.staged_operators.select(F.lit(s.versioned_platform).alias("platform"),
                                    F.col("operator_key").alias("source_id"), *cols)
    sts = m.staged_sites.select(F.lit(s.snapshot_platform).alias("platform"), F.col("site_no").alias("source_id"), *cols)
    return ops.unionByName(sts)


def inferred_ticket_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of snapshot tickets rebuilt from their final state."""
    return _model(spark, folder).inferred_versions


def fx_calendar_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of the published range crossed with every quoted currency."""
    from tillhouse.operators.rates import calendar_grid
    return calendar_grid(_model(spark, folder).staged_rates)


def fx_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar grid filled with the last published rate, its date and the days carried."""
    from tillhouse.operators.rates import calendar_grid, forward_fill
    r = _model(spark, folder).staged_rates
    return forward_fill(calendar_grid(r), r).withColumn(
        "carried_days", F.datediff("rate_date", "published_on").cast("int"))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every venue, customer, booking and payment key of the extracts, with its source id."""
    from tillhouse.operators.keys import surrogate_keys as keys
    m = _model(spark, folder)
    return keys(m.extracts, m.settings.versioned_platform, m.settings.snapshot_platform)


def currency_exponent_units(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket prices in major units with each currency's own number of decimals."""
    from tillhouse.functions.money import minor_to_major_by_currency
    m = _model(spark, folder)
    sites = m.staged_sites.select("site_no", "currency")
    t = m.extracts["tickets"].select(F.col("site_no").cast("bigint").alias("site_no"),
                                     F.col("ticket_no").cast("bigint").alias("ticket_no"),
                                     F.col("gross_minor").cast("bigint").alias("_minor"))
    return t.join(sites, "site_no", "left").select(
        "site_no", "ticket_no", "currency", minor_to_major_by_currency("_minor", "currency").alias("price_gross"))


# Analytics and monitoring

DEFAULT_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59)
DEFAULT_NOW = dt.datetime(2026, 1, 31, 0, 0, 0)


def venue_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, cancellations, guests and net takings per venue and local activity date."""
    m = _model(spark, folder)
    return analytics.venue_daily_kpis(m.mart_booking_takings, m.unmatched_bookings)


def prepaid_balance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Money each venue holds for activities still to come, rolled forward month by month."""
    m = _model(spark, folder)
    return analytics.prepaid_balance_by_month(m.fct_payment, m.unmatched_bookings)


def refund_outcome_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per platform and money outcome, with split payments."""
    m = _model(spark, folder)
    return analytics.refund_outcome_profile(m.mart_booking_takings, m.fct_payment)


def email_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned emails shared by records with different names."""
    return analytics.email_name_conflicts(_model(spark, folder).dim_customer)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows covering every local activity and booking date."""
    return analytics.date_dimension(_model(spark, folder).unmatched_bookings)


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products per platform and vertical with keys and booking counts."""
    m = _model(spark, folder)
    return analytics.product_dimension(m.unmatched_bookings, m.dim_venue)


PACE_DAYS = (0, 1, 7, 14, 30, 60, 90)


def fuzzy_customer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each customer record, by email or else by noted phone lines and similar names."""
    m = _model(spark, folder)
    phones = read_extracts(spark, folder, ("patron_phones", "profile_phones"))
    s = m.settings
    return matching.match_by_phone_and_name(m.dim_customer, matching.noted_phones(*phones.values(), s.versioned_platform, s.snapshot_platform))


def tenant_freshness(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Per venue, the latest event seen and the whole hours since."""
    m = _model(spark, folder)
    s = m.settings
    return monitoring.tenant_freshness(m.dim_venue, m.staged_versions, m.staged_tickets, m.fct_payment, now,
                                       s.versioned_platform, s.snapshot_platform)


def quarantine_size_and_age(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Count, money and age of quarantined payments per platform."""
    return monitoring.quarantine_size_and_age(_model(spark, folder).orphan_payments, now)


def daily_money_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Staged money against ledger plus quarantine per venue and local payment date."""
    m = _model(spark, folder)
    return monitoring.daily_money_reconciliation(m.all_payments, m.fct_booking, m.dim_venue, m.fct_payment,
                                                 m.orphan_payments)


def tenant_daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Venue-days whose new-booking count is far from the venue's recent mean."""
    return monitoring.daily_volume_anomalies(_model(spark, folder).unmatched_bookings)


# Estimates

def approx_people_per_venue_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people per venue and local activity month."""
    return estimates.people_per_venue_month(_model(spark, folder).fct_booking)


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of lead time per venue."""
    return estimates.lead_time_quantiles(_model(spark, folder).unmatched_bookings)


def approx_net_takings_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quartiles of USD net takings per booking, per platform and vertical."""
    m = _model(spark, folder)
    return estimates.net_takings_quantiles(m.mart_booking_takings, m.dim_venue)


def approx_busy_hours_by_vertical(spark: SparkSession, folder: str) -> DataFrame:
    """Share of live bookings per local start hour and vertical."""
    m = _model(spark, folder)
    return estimates.busy_hours_by_vertical(m.unmatched_bookings, m.dim_venue)


# Personal data and schemas

def _token_secret(spark: SparkSession, secret: str | None) -> str:
    if secret:
        return secret
    configured = spark.conf.get("tillhouse.email_token_key", None)
    if configured:
        return configured
    # Without a configured key, tokens are only comparable within this run.
    import secrets
    return secrets.token_hex(32)


def pseudonymous_person_keys(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Keyed HMAC tokens of cleaned emails per customer record, for matching without addresses.

    The key is the argument, else the session setting tillhouse.email_token_key, else a
    random key for this run only.
    """
    return privacy.email_tokens(_model(spark, folder).dim_customer, _token_secret(spark, secret))


def personal_data_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records after the erasure requests, which also take effect in the warehouse's stored copies.

    Lands the extracts first, so that the stored copies are those of this folder.
    """
    from tillhouse.sources.extracts import read_extract
    wh = _warehouse(spark)
    wh.land(folder)
    return wh.erase(read_extract(spark, folder, "erasure_requests"))


def source_schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Each extract's columns against the expected ones: ok, added, missing or retyped."""
    return _warehouse(spark).check_schemas(_model(spark, folder).extracts)


# Cancellation risk

RISK_CUTOFF = dt.date(2025, 10, 1)


def cancellation_risk_model(spark: SparkSession, folder: str, cutoff: dt.date = RISK_CUTOFF) -> DataFrame:
    """Cancellation probability of every booking with activity on or after the cutoff.

    The model is trained on earlier bookings; it and its holdout AUC are kept in this run's
    folder for later scoring.
    """
    from tillhouse.operators import risk
    from tillhouse.session import run_folder
    m = _model(spark, folder)
    features = risk.booking_features(m.fct_booking, m.fct_booking_version, m.dim_venue,
                                     risk.first_offers(m.staged_versions, m.settings.versioned_platform))
    scored, _ = risk.train_and_score(features, cutoff, run_folder(spark, "cancellation-model"))
    return scored


# Guest demand

FORECAST_DATE = dt.date(2025, 10, 1)


def guest_demand_forecast(spark: SparkSession, folder: str, forecast_date: dt.date = FORECAST_DATE) -> DataFrame:
    """Guests that each venue will host on each of the 28 days from the forecast date, from what was known by then.

    The model and the errors of forecast and baseline are kept in this run's folder.
    """
    from tillhouse.operators import demand
    from tillhouse.session import run_folder
    m = _model(spark, folder)
    states = read_extracts(spark, folder, ("ticket_snapshots",))["ticket_snapshots"]
    known = demand.known_states(m.staged_versions, states, forecast_date, m.settings.versioned_platform, m.settings.snapshot_platform)
    return demand.train_and_forecast(known, m.dim_venue.where(~F.col("is_test")), m.unmatched_bookings, forecast_date,
                                     run_folder(spark, "guest-forecast"))
