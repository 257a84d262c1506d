"""People across venues, months and customer records, on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tillhouse.operators.matching import match_by_phone_and_name, phone_line, plain_name
from tillhouse.operators.visitors import return_cohorts, venue_overlap


def test_overlap_equals_counting_pairs_of_venues(spark):
    rng = random.Random(4)
    rows = [(f"p{rng.randrange(60)}" if rng.random() < 0.95 else None, v := f"v{rng.randrange(9)}", "ab"[v > "v5"]) for _ in range(400)]
    people = {}
    for person, venue, _ in rows:
        if person:
            people.setdefault(venue, set()).add(person)
    want = {(a, b, len(people[a] & people[b]), len(people[a]), len(people[b]), (a > "v5") != (b > "v5"))
            for a, b in itertools.combinations(sorted(people), 2) if people[a] & people[b]}
    found = venue_overlap(spark.createDataFrame(rows, "person_key string, venue_key string, platform string"))
    assert found.columns == ["venue_a", "venue_b", "shared_people", "people_a", "people_b", "cross_platform"]
    assert {tuple(r) for r in found.collect()} == want


def test_cohorts_follow_people_from_their_first_month(spark):
    day, usd = dt.date, Decimal
    rows = [("a", day(2024, 12, 31), usd("1.005")), ("a", day(2025, 1, 1), usd("2")), ("a", day(2025, 1, 2), None),
            ("b", day(2024, 12, 1), usd("-2.010")), ("c", day(2025, 1, 5), None), ("b", day(2025, 12, 1), usd("4"))]
    found = {(r.cohort, r.months_since): tuple(r)[2:] for r in return_cohorts(
        spark.createDataFrame(rows, "person_key string, activity_date_local date, net_takings_usd decimal(37,8)")).collect()}
    assert found == {("2024-12", 0): (2, 2, usd("-1.01")),  # -1.005, rounded away from zero
                     ("2024-12", 1): (1, 2, usd("2.00")), ("2024-12", 12): (1, 1, usd("4.00")), ("2025-01", 0): (1, 1, None)}


def test_lines_and_names(spark):
    values = ["+999 00 234-5707", "(00) 234-5707 ", "0002345707", "000 000 0000", "n/a", "", None, "12345"]
    lines = [r[0] for r in spark.createDataFrame([(v,) for v in values], "p string").select(phone_line(F.col("p"))).collect()]
    assert lines == ["002345707"] * 3 + [None] * 5
    names = [r[0] for r in spark.createDataFrame([(" Ulzél  O'Röß-Ny",), ("ŠÍM",), ("",)], "n string").select(plain_name(F.col("n"))).collect()]
    assert names == ["ulzeloroßny", "sim", ""]


def test_made_up_people_are_found_again(spark):
    """Every person has up to five records, each with a slip in its noted name; two people share each phone line."""
    rng = random.Random(11)
    name = lambda: "".join(rng.choice(("bel", "dor", "mar", "xan", "quin", "ros", "tam", "wen")) for _ in range(4)).capitalize()

    def slip(text):
        at = rng.randrange(len(text))
        return rng.choice((text.upper(), text[:at] + text[at + 1:], text[:at] + text[at] + text[at:], text[:at] + "z" + text[at + 1:], f" {text[:4]} {text[4:]}"))

    records, phones, truth = [], [], {}
    for person in range(120):
        own, line = name(), f"7{person // 2:08d}"
        for record in range(rng.randint(1, 5)):
            key = f"c{person:03d}-{record}"
            email = f"e{person}@x.test" if record == 0 and person % 3 else None
            records.append((key, email or f"alone {key}", email, own[:6], own[6:]))
            phones.append((key, slip(own), line))
            truth.setdefault(person, set()).add(key)
    # Reception's number stands on many records, whose names differ.
    others = [(f"d{i:03d}", f"alone d{i:03d}", None, str(name()), name()) for i in range(300)]
    phones += [(r[0], r[3] + r[4], "700000000") for r in others]
    customers = spark.createDataFrame(records + others, "customer_key string, person_key string, email string, first_name string, last_name string")
    found = match_by_phone_and_name(customers, spark.createDataFrame(phones, "customer_key string, name string, line string")).collect()
    assert len(found) == len(records) + len(others)
    groups = {}
    for r in found:
        groups.setdefault(r.matched_person_key, set()).add(r.customer_key)
        assert r.group_records >= 1 and (r.match_method != "unmatched" or r.group_records == 1)
    assert {frozenset(g) for g in groups.values() if min(g) < "d"} == {frozenset(g) for g in truth.values()}
    assert sum(len(g) > 1 for g in groups.values() if min(g) >= "d") == 0
    by_email = {r.customer_key: r.matched_person_key for r in found}
    assert all(by_email[f"c{p:03d}-0"] == f"e{p}@x.test" for p in range(120) if p % 3)


def test_nobody_is_matched_without_phones(spark):
    customers = spark.createDataFrame([("a", "p1", "x@x.test", "Ann", None), ("b", "p1", "x@x.test", "Ann", "Lee"), ("c", "p2", None, None, None)],
                                      "customer_key string, person_key string, email string, first_name string, last_name string")
    found = match_by_phone_and_name(customers, spark.createDataFrame([], "customer_key string, name string, line string"))
    assert sorted(map(tuple, found.collect())) == [("a", "p1", "p1", "email", 2), ("b", "p1", "p1", "email", 2), ("c", "p2", "p2", "unmatched", 1)]
