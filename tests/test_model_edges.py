"""Hand-built cases for the core model: keys, history, latest state, rates, payments and answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import builders as B
from tillhouse.operators import quality
from tillhouse.plans.model import Model


def version(key, seq, lifecycle="LIVE", party=2, net="10.00", tax="2.00", valid="2025-03-01T10:00:00Z",
            start="2025-03-10T10:00:00Z", booked="2025-03-01T10:00:00Z", patron=100):
    return {"reservation_key": key, "version_seq": seq, "operator_key": 10, "patron_key": patron,
            "offering": "Lane ", "session_start_ts": start, "booked_ts": booked, "valid_from_ts": valid,
            "lifecycle": lifecycle, "party_size": party, "price_net": Decimal(net), "price_tax": Decimal(tax),
            "iso_currency": "GBP"}


def ticket(no, outcome="FULFILLED", opened="2025-03-01 09:00:00", session="2025-03-05 18:00:00", withdrawn=None,
           site=1, profile=5, minor=1999):
    return {"site_no": site, "ticket_no": no, "profile_no": profile, "opened_local": opened,
            "session_local": session, "product_label": " Heat", "head_count": 3, "gross_minor": minor,
            "outcome": outcome, "withdrawn_local": withdrawn}


def rate(day, ccy, value, quote="USD"):
    return {"as_of": day, "base_ccy": ccy, "quote_ccy": quote, "usd_per_unit": Decimal(value)}


def test_same_ticket_number_at_two_sites_gives_two_keys(spark):
    site2 = {**B.SITE, "site_no": 2}
    m = Model(B.extracts(spark, sites=[B.SITE, site2], tickets=[ticket(17, site=1), ticket(17, site=2)]))
    keys = {r["booking_key"] for r in m.fct_booking.collect()}
    assert len(keys) == 2


def test_withdrawn_ticket_has_two_inferred_versions(spark):
    m = Model(B.extracts(spark, sites=[B.SITE], tickets=[
        ticket(1, outcome="WITHDRAWN", withdrawn="2025-03-02 12:00:00")]))
    h = sorted(m.fct_booking_version.collect(), key=lambda r: r["version_no"])
    assert [r["version_no"] for r in h] == [1, 2]
    assert h[0]["valid_to_utc"] == h[1]["valid_from_utc"] == dt.datetime(2025, 3, 2, 1, 0)  # Sydney is UTC+11
    assert h[0]["is_current"] is False and h[1]["is_current"] is True and h[1]["is_cancelled"] is True
    assert all(r["is_inferred"] for r in h)
    b = m.fct_booking.first()
    assert b["version_count"] == 2 and b["is_cancelled"] is True and b["price_gross"] == Decimal("19.99")
    assert b["product"] == "Heat" and b["currency"] == "AUD"


def test_latest_state_skips_null_values(spark):
    m = Model(B.extracts(spark, operators=[B.OPERATOR], reservation_versions=[
        version(1, 1, party=4), version(1, 2, party=None, valid="2025-03-02T10:00:00Z", net="20.00"),
        version(1, 2, party=None, valid="2025-03-02T10:00:00Z", net="20.00")]))   # an exact repeat
    b = m.fct_booking.first()
    assert b["party_size"] == 4 and b["price_gross"] == Decimal("22.00") and b["version_count"] == 2
    assert b["product"] == "Lane" and m.fct_booking_version.count() == 2


def test_cancellation_time_is_the_earliest_cancelled_version(spark):
    m = Model(B.extracts(spark, operators=[B.OPERATOR], reservation_versions=[
        version(1, 1), version(1, 2, "CANCELLED", valid="2025-03-02T10:00:00Z"),
        version(1, 3, "CANCELLED", valid="2025-03-03T10:00:00Z")]))
    b = m.fct_booking.first()
    assert b["is_cancelled"] and b["cancelled_at_utc"] == dt.datetime(2025, 3, 2, 10, 0)


def test_lead_time_counts_local_calendar_days(spark):
    # Booked 23:50 local for 00:10 the next day (London in winter is UTC).
    m = Model(B.extracts(spark, operators=[B.OPERATOR], reservation_versions=[
        version(1, 1, booked="2025-01-10T23:50:00Z", start="2025-01-11T00:10:00Z")]))
    assert m.fct_booking.first()["lead_time_days"] == 1


def test_weekend_carries_friday_rate(spark):
    m = Model(B.extracts(spark, rates_daily=[rate(dt.date(2025, 1, 3), "GBP", "1.250000"),
                                             rate(dt.date(2025, 1, 6), "GBP", "1.260000"),
                                             rate(dt.date(2025, 1, 6), "GBP", "1.260000"),
                                             rate(dt.date(2025, 1, 4), "GBP", "9.000000", quote="EUR")]))
    fx = {(r["rate_date"], r["currency"]): r for r in m.dim_fx_daily.collect()}
    assert len(fx) == 8 and m.dim_fx_daily.count() == 8
    sat = fx[(dt.date(2025, 1, 4), "GBP")]
    assert sat["usd_per_unit"] == Decimal("1.25") and sat["published_on"] == dt.date(2025, 1, 3)
    assert sat["is_carried_forward"] is True
    assert fx[(dt.date(2025, 1, 4), "USD")]["usd_per_unit"] == Decimal("1")


def test_currency_first_published_later_is_null_before(spark):
    m = Model(B.extracts(spark, rates_daily=[rate(dt.date(2025, 1, 1), "GBP", "1.2"),
                                             rate(dt.date(2025, 1, 3), "NZD", "0.6")]))
    fx = {(r["rate_date"], r["currency"]): r for r in m.dim_fx_daily.collect()}
    early = fx[(dt.date(2025, 1, 2), "NZD")]
    assert early["usd_per_unit"] is None and early["published_on"] is None and early["is_carried_forward"] is None


def _paid_model(spark, movements, rates=None):
    return Model(B.extracts(
        spark, operators=[B.OPERATOR], reservation_versions=[version(1, 1, start="2025-03-10T10:00:00Z")],
        money_movements=movements, rates_daily=rates or [rate(dt.date(2025, 3, 1), "GBP", "1.234567"),
                                                         rate(dt.date(2025, 3, 20), "GBP", "1.3")]))


def movement(key, res, direction, value):
    return {"movement_key": key, "reservation_key": res, "direction": direction, "value": Decimal(value),
            "iso_currency": "GBP", "moved_ts": "2025-03-01T12:00:00Z", "rail": "Card", "memo": None}


def test_takings_are_exact_at_the_activity_date_rate(spark):
    m = _paid_model(spark, [movement(1, 1, "IN", "100.01"), movement(2, 1, "OUT", "80.00")])
    t = m.mart_booking_takings.first()
    assert (t["collected"], t["refunded"], t["net_takings"]) == (Decimal("100.01"), Decimal("80.00"), Decimal("20.01"))
    assert t["fx_rate"] == Decimal("1.234567") and t["net_takings_usd"] == Decimal("24.70368567")
    assert m.fct_payment.first()["method"] == "card"


def test_unpaid_booking_has_zero_takings_and_orphans_are_quarantined(spark):
    m = _paid_model(spark, [movement(1, 999, "IN", "5.00"), movement(2, None, "IN", "6.00")])
    t = m.mart_booking_takings.first()
    assert (t["collected"], t["refunded"], t["net_takings"]) == (0, 0, 0)
    assert m.fct_payment.count() == 0
    orphans = {r["source_payment_id"]: r for r in m.orphan_payments.collect()}
    assert set(orphans) == {"1", "2"} and orphans["2"]["booking_key"] is None
    assert all(r["reason"] == "booking not found in extract" for r in orphans.values())


def test_conservation_passes_without_orphans(spark):
    m = _paid_model(spark, [movement(1, 1, "IN", "12.00")])
    row = quality.money_conservation_check(m.staged_movements, m.staged_settlements, m.fct_payment,
                                           m.orphan_payments).first()
    assert row["failures"] == 0


def test_placeholder_emails_are_separate_people(spark):
    profiles = [{"site_no": 1, "profile_no": i, "mail": "none@none.com", "first": "A", "surname": "B",
                 "joined_local": None} for i in (1, 2)]
    m = Model(B.extracts(spark, sites=[B.SITE], profiles=profiles))
    assert m.dim_person.count() == 2
    assert {r["match_method"] for r in m.dim_person.collect()} == {"unmatched"}


def test_results_do_not_depend_on_input_order(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    a = Model.from_folder(spark, folder)
    shuffled = {k: v.orderBy(F.rand(7)).repartition(5) for k, v in a.extracts.items()}
    b = Model(shuffled)
    for name in ("fct_booking", "fct_booking_version", "mart_booking_takings", "dim_fx_daily"):
        assert sorted(map(tuple, getattr(a, name).collect()), key=str) == \
            sorted(map(tuple, getattr(b, name).collect()), key=str), name
