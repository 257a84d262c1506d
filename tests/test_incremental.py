"""Batch-by-batch loading with changed rows gives what a full build on the latest rows gives."""

from __future__ import annotations

import datetime as dt

import pytest

import builders
import compare
from tillhouse.functions.keys import source_key
from tillhouse.operators.ledger import late_promotions
from tillhouse.plans.model import Model


def test_payments_are_held_until_their_booking_lands(spark):
    """Each made-up movement is paid on 1 March and so lands on the 2nd; reservation n lands as its comment says."""
    version = {"version_seq": 1, "operator_key": 10, "patron_key": 1, "lifecycle": "LIVE"}
    reservations = {1: "2025-03-02",  # on the same day
                    2: "2025-03-05",  # later
                    3: None,          # in no feed, so last of all
                    5: "2025-03-05"}  # later, and its venue is unknown
    tables = builders.extracts(
        spark, operators=[builders.OPERATOR], sites=[builders.SITE],
        reservation_versions=[{**version, "reservation_key": k, "operator_key": 99 if k == 5 else 10} for k in reservations],
        money_movements=[{"movement_key": k, "reservation_key": k, "direction": "IN", "moved_ts": "2025-03-01T23:30:00Z"} for k in range(1, 6)]
        + [{"movement_key": 6, "reservation_key": 1, "direction": "IN"}])  # no date, so first of all
    landed = [(k, dt.date.fromisoformat(d)) for k, d in reservations.items() if d]
    tables["reservation_feed"] = spark.createDataFrame(landed * 2, "reservation_key long, extract_date date")
    m = Model(tables)
    got = {r.payment_key: (r.promoted, r.still_quarantined) for r in late_promotions(tables, m.unmatched_bookings, m.dim_venue).collect()}
    keys = {r[1]: r[0] for r in tables["money_movements"].select(source_key("hopscotch", "movement", "movement_key"), "movement_key").collect()}
    assert got == {keys[2]: (True, False), keys[3]: (True, False), keys[4]: (False, True), keys[5]: (False, False), keys[6]: (True, False)}
