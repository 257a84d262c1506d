"""Takings as first reported against takings now, worked by hand on made-up rows and by plain Python on whole tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tillhouse.operators.restatement import dates_at_close, landed_dates, landed_payments, month_restatement
from tillhouse.plans import queries
from tillhouse.plans.model import Model
from tillhouse.sources.extracts import read_extracts

D = dt.date


def _landed(spark, *rows):
    return spark.createDataFrame([("b", *r) for r in rows], "booking_key string, landed_on date, rank int, activity_date date")


@pytest.mark.parametrize("rows, expected", [
    ([(D(2025, 4, 5), 1, D(2025, 3, 9))], [D(2025, 3, 9)]),  # lands on the closing day itself
    ([(D(2025, 4, 6), 1, D(2025, 3, 9))], []),  # a day too late
    ([(D(2025, 3, 1), 1, D(2025, 3, 9)), (D(2025, 4, 5), 2, D(2025, 4, 20))], [D(2025, 4, 20)]),  # moved before March closed
    ([(D(2025, 3, 1), 1, D(2025, 3, 9)), (D(2025, 4, 6), 2, D(2025, 4, 20))], [D(2025, 3, 9), D(2025, 4, 20)]),  # moved after it
    ([(D(2025, 3, 1), 2, D(2025, 3, 9)), (D(2025, 3, 2), 1, D(2025, 5, 1))], [D(2025, 3, 9)]),  # an older version lands later
    ([(D(2025, 3, 1), 1, D(2025, 3, 9)), (D(2025, 3, 1), 1, D(2025, 3, 12))], [D(2025, 3, 12)]),  # ties take the latest date
])
def test_date_known_when_its_month_closed(spark, rows, expected):
    assert sorted(r.activity_date for r in dates_at_close(_landed(spark, *rows), 5).collect()) == expected


def test_late_money_and_late_moves_change_a_reported_month(spark):
    """10 arrives in time and 5 after the close; then the booking moves to April. The rate of 10 April is missing."""
    bookings = spark.createDataFrame([("b", "v", "GBP")], "booking_key string, venue_key string, currency string")
    takings = spark.createDataFrame([("v", D(2025, 4, 10), None)], "venue_key string, activity_date_local date, net_takings_usd decimal(37,8)")
    money = spark.createDataFrame([("b", Decimal(10), D(2025, 4, 5)), ("b", Decimal(5), D(2025, 4, 6)), ("b", Decimal("0.01"), None)],
                                  "booking_key string, amount decimal(12,2), paid_landed_on date")
    rates = spark.createDataFrame([(D(2025, 3, 9), "GBP", Decimal("1.5"))], "rate_date date, currency string, usd_per_unit decimal(18,6)")
    landed = _landed(spark, (D(2025, 3, 1), 1, D(2025, 3, 9)), (D(2025, 4, 20), 2, D(2025, 4, 10)))
    found = month_restatement(takings, bookings, landed, money, rates).collect()
    assert sorted(map(tuple, found)) == [("v", "2025-03", Decimal("15.02"), Decimal(0), Decimal("-15.02")), ("v", "2025-04", Decimal(0), Decimal(0), Decimal(0))]


def test_whole_tables_equal_a_plain_loop(spark, data_dir):
    """Every booking's landed rows are searched anew for each month, without intervals."""
    folder = f"{data_dir}/sf0.001"
    m = Model.from_folder(spark, folder)
    feeds = read_extracts(spark, folder, ("reservation_feed", "ticket_snapshots"))
    takings = m.mart_booking_takings.where("not is_test").collect()
    zones = m.unmatched_bookings.join(m.dim_venue, "venue_key").select("booking_key", "tz")
    rows, money = defaultdict(list), defaultdict(list)
    for r in landed_dates(*feeds.values(), zones).collect():
        rows[r.booking_key].append(r)
    for r in landed_payments(m.staged_movements, m.staged_settlements).collect():
        money[r.booking_key].append(r)
    rates = {(r.rate_date, r.currency): r.usd_per_unit for r in m.dim_fx_daily.collect()}
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for t in takings:
        if t.activity_date_local:
            sums[t.venue_key, f"{t.activity_date_local:%Y-%m}"][1] += t.net_takings_usd or 0
        for month in {f"{r.activity_date:%Y-%m}" for r in rows[t.booking_key]}:
            year, number = map(int, month.split("-"))
            close = D(year + number // 12, number % 12 + 1, 5)
            known = [(r.rank, r.activity_date) for r in rows[t.booking_key] if r.landed_on <= close]
            if known and f"{max(known)[1]:%Y-%m}" == month:
                paid = sum(p.amount for p in money[t.booking_key] if p.paid_landed_on is None or p.paid_landed_on <= close)
                sums[t.venue_key, month][0] += paid * (rates.get((max(known)[1], t.currency)) or 0)
    cents = lambda v: v.quantize(Decimal("0.01"), ROUND_HALF_UP)
    expected = {(*k, cents(a), cents(b), cents(b) - cents(a)) for k, (a, b) in sums.items()}
    found = queries.month_close_restatement(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100
    assert any(r.change_usd for r in found)
