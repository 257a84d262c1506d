"""Estimates against exact answers; tokens against a reference HMAC; schema and erasure rules."""

from __future__ import annotations

import hashlib
import hmac
import math

import pytest
from pyspark.sql import functions as F

import builders as B
from tillhouse.operators import estimates, privacy
from tillhouse.operators.schema_contract import breaking, schema_status
from tillhouse.plans import queries
from tillhouse.plans.model import Model


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return Model.from_folder(spark, f"{data_dir}/sf0.01")


def test_people_estimate_is_within_tolerance(model):
    b = model.fct_booking
    exact = {(r[0], r[1]): r[2] for r in b.groupBy("venue_key", F.date_format("activity_date_local", "yyyy-MM"))
             .agg(F.count_distinct("person_key")).collect()}
    est = {(r[0], r[1]): r[2] for r in estimates.people_per_venue_month(b).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n, k
        else:
            assert abs(est[k] - n) <= max(2, 0.05 * n), k


def _rank_ok(values, estimate, q, tolerance):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < estimate)
    hi = sum(1 for v in values if v <= estimate)
    slack = max(1, tolerance * n)
    return lo - slack <= q * n <= hi + slack


def test_lead_time_quantiles_rank_error(model):
    b = model.fct_booking.where(F.col("lead_time_days").isNotNull())
    groups = {}
    for r in b.select("venue_key", "lead_time_days").collect():
        groups.setdefault(r[0], []).append(r[1])
    got = {r["venue_key"]: r for r in estimates.lead_time_quantiles(model.fct_booking).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k]["bookings"] == len(vals)
        assert _rank_ok(vals, got[k]["p50_days"], 0.5, 0.01)
        assert _rank_ok(vals, got[k]["p90_days"], 0.9, 0.01)


def test_net_takings_quartiles_rank_error(model):
    t = model.mart_booking_takings.where(F.col("net_takings_usd").isNotNull()).join(
        model.dim_venue.select("venue_key", "vertical"), "venue_key")
    groups = {}
    for r in t.select("platform", "vertical", F.col("net_takings_usd").cast("double")).collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    got = {(r[0], r[1]): r for r in estimates.net_takings_quantiles(model.mart_booking_takings, model.dim_venue).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, got[k][col], q, 0.01), (k, col)


def test_busy_hour_shares_sum_to_one(model):
    rows = estimates.busy_hours_by_vertical(model.fct_booking, model.dim_venue).collect()
    totals = {}
    for r in rows:
        totals[r["vertical"]] = totals.get(r["vertical"], 0) + r["share"]
        assert 0 <= r["hour"] <= 23
    assert all(math.isclose(v, 1.0, abs_tol=1e-9) for v in totals.values())


def test_email_tokens_match_reference_hmac(spark):
    secret = "test-secret"  # made up for the test
    df = spark.createDataFrame([("k1", "ann@x.test"), ("k2", None), ("k3", "ann@x.test"), ("k4", "bob@x.test")],
                               "customer_key string, email string")
    got = {r[0]: r[1] for r in privacy.email_tokens(df, secret).collect()}
    want = hmac.new(secret.encode(), b"ann@x.test", hashlib.sha256).hexdigest()
    assert got["k1"] == got["k3"] == want and got["k2"] is None and got["k4"] != want
    long_key = "k" * 100  # longer than one block, so it is hashed first
    got = privacy.email_tokens(df, long_key).where("customer_key = 'k4'").first()[1]
    assert got == hmac.new(long_key.encode(), b"bob@x.test", hashlib.sha256).hexdigest()


def test_token_output_holds_no_email(spark, data_dir):
    df = queries.pseudonymous_person_keys(spark, f"{data_dir}/sf0.001", secret="s")
    assert df.columns == ["customer_key", "email_token"]
    assert df.where(F.col("email_token").contains("@")).count() == 0


def test_erasure_acts_once_and_ignores_unknown_emails(spark):
    # Made-up people and requests for the test.
    patrons = [{"patron_key": 1, "operator_key": 10, "contact_email": "Ann@X.test", "given_name": "Ann",
                "family_name": "Lee", "registered_ts": "2025-01-01T00:00:00Z"},
               {"patron_key": 2, "operator_key": 10, "contact_email": "bob@x.test", "given_name": "Bob",
                "family_name": "Ray", "registered_ts": "2025-01-01T00:00:00Z"}]
    requests = [{"request_id": 1, "email": " ann@x.TEST ", "requested_ts": "2025-02-01T00:00:00Z", "channel": "web"},
                {"request_id": 2, "email": "ann@x.test", "requested_ts": "2025-02-02T00:00:00Z", "channel": "email"},
                {"request_id": 3, "email": "nobody@x.test", "requested_ts": "2025-02-03T00:00:00Z", "channel": "phone"}]
    ex = B.extracts(spark, operators=[B.OPERATOR], patrons=patrons, erasure_requests=requests)
    m = Model(ex)
    out = {r["customer_key"]: r for r in privacy.apply_erasure(m.dim_customer, ex["erasure_requests"]).collect()}
    assert len(out) == 2
    ann = out[hashlib.md5(b"hopscotch|patron|1").hexdigest()]
    assert ann["erased"] and ann["email"] is None and ann["first_name"] is None
    assert ann["person_key"] == hashlib.md5(("unmatched|" + ann["customer_key"]).encode()).hexdigest()
    bob = out[hashlib.md5(b"hopscotch|patron|2").hexdigest()]
    assert not bob["erased"] and bob["email"] == "bob@x.test"
    log = {r["request_id"]: r["records_erased"] for r in privacy.erasure_log(m.dim_customer, ex["erasure_requests"]).collect()}
    assert log == {1: 1, 2: 1, 3: 0}


def test_schema_contract(spark, data_dir):
    m = Model.from_folder(spark, f"{data_dir}/sf0.001")
    status = schema_status(spark, m.extracts)
    assert {r["status"] for r in status.collect()} == {"ok"}
    assert breaking(status) == []
    ex = dict(m.extracts)
    ex["sites"] = ex["sites"].drop("olson_tz").withColumn("extra", F.lit(1))
    ex["tickets"] = ex["tickets"].withColumn("head_count", F.col("head_count").cast("double"))
    drift = {(r[0], r[1]): r[2] for r in schema_status(spark, ex).collect()}
    assert drift[("sites", "olson_tz")] == "missing" and drift[("sites", "extra")] == "added"
    assert drift[("tickets", "head_count")] == "retyped"
    assert breaking(schema_status(spark, ex)) == [("sites", "olson_tz", "missing"), ("tickets", "head_count", "retyped")]
