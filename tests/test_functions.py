"""Edge cases of the column expressions: emails, clocks, instants, units, signs and rounding."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders
from tillhouse.functions.keys import packed, person_key, source_key, unpacked
from tillhouse.functions.money import (minor_to_major, minor_to_major_by_currency, percent_half_up,
                                       signed_by_direction, type_by_sign)
from tillhouse.functions.text import clean_email, strip_spaces
from tillhouse.functions.times import local_to_utc, parse_instant, utc_to_local
from tillhouse.operators.keys import surrogate_keys


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,clean", [
    (" Ann@Example.COM ", "ann@example.com"),
    (" Ann@Example.COM ", "ann@example.com"),
    ("ann@example.com\t", "ann@example.com\t"),
    ("", None), ("   ", None), (None, None),
    ("NONE@none.com", None), (" noemail@APEXVENUE.invalid ", None),
    ("not-an-email", "not-an-email"),
])
def test_clean_email(spark, raw, clean):
    assert one(spark, clean_email, raw, "string") == clean


def test_strip_spaces_keeps_tabs_and_case(spark):
    assert one(spark, strip_spaces, "  Velvet Axe\t ", "string") == "Velvet Axe\t"


def test_utc_to_local_crosses_the_year(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 30), "Australia/Sydney")], "t timestamp_ntz, z string")
    assert df.select(utc_to_local("t", "z")).first()[0] == dt.datetime(2025, 1, 1, 10, 30)


@pytest.mark.parametrize("wall,zone,utc", [
    (dt.datetime(2025, 10, 26, 1, 30), "Europe/London", dt.datetime(2025, 10, 26, 1, 30)),   # repeated: later
    (dt.datetime(2025, 3, 30, 1, 30), "Europe/London", dt.datetime(2025, 3, 30, 1, 30)),     # skipped
    (dt.datetime(2025, 10, 25, 1, 30), "Europe/London", dt.datetime(2025, 10, 25, 0, 30)),   # day before
    (dt.datetime(2025, 4, 6, 2, 30), "Australia/Sydney", dt.datetime(2025, 4, 5, 16, 30)),   # repeated: later
    (dt.datetime(2025, 11, 2, 1, 30), "America/New_York", dt.datetime(2025, 11, 2, 6, 30)),  # repeated: later
    (dt.datetime(2025, 7, 1, 12, 0), "America/Phoenix", dt.datetime(2025, 7, 1, 19, 0)),
    (dt.datetime(2025, 7, 1, 12, 0), None, None),
])
def test_local_to_utc(spark, wall, zone, utc):
    df = spark.createDataFrame([(wall, zone)], "t timestamp_ntz, z string")
    assert df.select(local_to_utc("t", "z")).first()[0] == utc


@pytest.mark.parametrize("text,utc", [
    ("2025-01-01T10:00:00+02:00", dt.datetime(2025, 1, 1, 8, 0)),
    ("2025-01-01T10:00:00-05:30", dt.datetime(2025, 1, 1, 15, 30)),
    ("2025-01-01T10:00:00Z", dt.datetime(2025, 1, 1, 10, 0)),
    ("2025-11-05T18:45:00.123456Z", dt.datetime(2025, 11, 5, 18, 45, 0, 123456)),
    ("2025-01-01T00:30:00+01:00", dt.datetime(2024, 12, 31, 23, 30)),
    (None, None),
])
def test_parse_instant(spark, text, utc):
    assert one(spark, parse_instant, text, "string") == utc


def test_parse_instant_is_independent_of_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert one(spark, parse_instant, "2025-01-01T10:00:00+02:00", "string") == dt.datetime(2025, 1, 1, 8, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_parse_instant_fails_on_bad_text(spark):
    with pytest.raises(Exception, match="instant"):
        one(spark, parse_instant, "next tuesday", "string")


def test_minor_units(spark):
    assert one(spark, minor_to_major, 1999, "bigint") == Decimal("19.99")
    assert one(spark, minor_to_major, None, "bigint") is None
    df = spark.createDataFrame([(1999, "JPY"), (1999, "KWD"), (1999, "GBP")], "m bigint, c string")
    got = [r[0] for r in df.select(minor_to_major_by_currency("m", "c")).collect()]
    assert got == [Decimal("1999.000"), Decimal("1.999"), Decimal("19.990")]


def test_direction_signs(spark):
    df = spark.createDataFrame([("IN", Decimal("5.00")), ("OUT", Decimal("5.00")), ("X", Decimal("5.00")),
                                ("in", Decimal("5.00")), (None, Decimal("5.00"))], "d string, v decimal(12,2)")
    t, a = signed_by_direction("d", "v")
    got = [tuple(r) for r in df.select(t, a).collect()]
    assert got == [("collection", Decimal("5.00")), ("refund", Decimal("-5.00")), (None, Decimal("-5.00")),
                   (None, Decimal("-5.00")), (None, Decimal("-5.00"))]


def test_sign_classification(spark):
    df = spark.createDataFrame([(Decimal("-1.00"),), (Decimal("0.00"),), (None,), (Decimal("3.00"),)], "a decimal(12,2)")
    assert [r[0] for r in df.select(type_by_sign("a")).collect()] == ["refund", "collection", "collection", "collection"]


@pytest.mark.parametrize("part,whole,pct", [(1, 3, 33.3), (2, 3, 66.7), (1, 8, 12.5), (1, 200, 0.5), (1, 2000, 0.1),
                                            (1, 2001, 0.0), (0, 5, 0.0), (5, 5, 100.0), (201, 2000, 10.1)])
def test_percent_half_up(spark, part, whole, pct):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(percent_half_up("p", "w")).first()[0] == pct


def test_keys(spark):
    df = spark.createDataFrame([(17, 1), (17, 2), (None, 3)], "t long, s long")
    keys = [r[0] for r in df.select(source_key("apex", "ticket", "t", scope="s")).collect()]
    assert keys[0] != keys[1] and keys[2] is None
    import hashlib
    assert keys[0] == hashlib.md5(b"apex|site=1|ticket|17").hexdigest()
    p = spark.createDataFrame([("a@b.c", "k1"), (None, "k2")], "e string, k string").select(person_key("e", "k"))
    assert [r[0] for r in p.collect()] == [hashlib.md5(b"email|a@b.c").hexdigest(),
                                           hashlib.md5(b"unmatched|k2").hexdigest()]


def test_surrogate_keys_shuffle_ids_once_and_count_missing_ones_once(spark):
    """Made-up payments without a ticket, or of one ticket at two sites."""
    pay = [{"site_no": s, "settle_no": n, "ticket_no": t} for s, n, t in [(1, 1, 5), (2, 1, 5), (1, 2, None), (2, 2, None), (1, 1, 5)]]
    keys = surrogate_keys(builders.extracts(spark, settlements=pay, money_movements=[{"movement_key": 5}]))
    got = sorted((r.entity, r.platform, str(r.source_id)) for r in keys.collect())
    assert got == [("booking", "apex", "1-5"), ("booking", "apex", "2-5"), ("booking", "apex", "None"), ("booking", "hopscotch", "None"),
                   ("payment", "apex", "1-1"), ("payment", "apex", "1-2"), ("payment", "apex", "2-1"), ("payment", "apex", "2-2"), ("payment", "hopscotch", "5")]
    assert keys.where("source_id = '1-5'").first().key == hashlib.md5(b"apex|site=1|ticket|5").hexdigest()
    plan = keys._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1


def test_packed_keys_are_short_and_stay_different(spark):
    digest = hashlib.md5(b"x").hexdigest()
    keys = [digest, digest.upper(), digest[:16], "", " ", "k\u00e9", None]
    rows = spark.createDataFrame([(k,) for k in keys], "k string").select("k", packed("k").alias("p"), unpacked(packed("k")).alias("back")).collect()
    assert [r.back for r in rows] == keys and len(rows[0].p) == 16
    assert len({None if r.p is None else bytes(r.p) for r in rows}) == len(keys)
