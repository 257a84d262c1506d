"""Streams give what the batch model gives, with repeated and late rows and after restarts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders
import compare
from tillhouse.operators.bookings import HISTORY_COLUMNS
from tillhouse.plans.model import Model
from tillhouse.streaming.history import VERSION_SCHEMA, BookingHistory, known_versions
from tillhouse.streaming.placement import PaymentPlacement, booking_events, by_booking, payment_events


def _same(got, want):
    problem = compare.diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*got.columns).collect()])
    assert not problem, problem


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


class Stopped(Exception):
    """Raised by a test to end a batch part way."""


def test_history_with_late_and_repeated_versions_and_a_stop_inside_a_batch(spark, data_dir, tmp_path):
    m = Model.from_folder(spark, f"{data_dir}/sf0.001")
    versions = m.extracts["reservation_versions"]
    # Later versions come first, and every fifth booking's come twice.
    versions.where("version_seq > 1").coalesce(1).write.parquet(f"{tmp_path}/in/a")
    versions.where("version_seq = 1 or reservation_key % 5 = 0").coalesce(1).write.parquet(f"{tmp_path}/in/b")

    class Stopping(BookingHistory):
        def process(self, rows, batch_id):
            super().process(rows, batch_id)
            if batch_id == 1:
                raise Stopped

    with pytest.raises(Exception, match="Stopped"):
        Stopping(spark, f"{tmp_path}/out", m.extracts["operators"]).run(_stream(spark, VERSION_SCHEMA, f"{tmp_path}/in"), f"{tmp_path}/checkpoint")
    job = BookingHistory(spark, f"{tmp_path}/out", m.extracts["operators"])
    job.run(_stream(spark, VERSION_SCHEMA, f"{tmp_path}/in"), f"{tmp_path}/checkpoint")
    assert job.history().columns == [c for c in HISTORY_COLUMNS if c != "is_inferred"]
    _same(job.history(), m.fct_booking_version.where("not is_inferred"))


def _placement(spark, folder, tables, job_type=PaymentPlacement):
    """A new placement job on the files in ``folder/in``, as after a restart, and the function that runs it."""
    def feed(name):
        (folder / "in" / name).mkdir(parents=True, exist_ok=True)
        return spark.readStream.schema(tables[name].schema).option("recursiveFileLookup", True).parquet(f"{folder}/in/{name}")

    events = payment_events(feed("money_movements"), feed("settlements"), tables["sites"]).unionByName(
        booking_events(feed("reservation_versions"), feed("tickets"), tables["operators"]))
    job = job_type(spark, f"{folder}/out", Model(tables).dim_venue)
    return job, lambda: job.run(events, f"{folder}/checkpoint")


def _takings(m):
    paid = m.fct_payment.join(m.unmatched_bookings.select("booking_key", "activity_date_local"), "booking_key")
    return paid.groupBy("venue_key", "activity_date_local").agg(F.sum("amount").alias("net_takings"))


def test_payments_before_their_bookings_are_placed_and_counted_once(spark, data_dir, tmp_path):
    m = Model.from_folder(spark, f"{data_dir}/sf0.001")
    arrive = lambda part, *names: [m.extracts[n].coalesce(1).write.parquet(f"{tmp_path}/in/{n}/{part}") for n in names]

    class Stopping(PaymentPlacement):
        def process(self, changes, batch_id):
            super().process(changes, batch_id)
            if batch_id == 1:
                raise Stopped

    arrive("a", "money_movements", "settlements")
    job, run = _placement(spark, tmp_path, m.extracts)
    run()
    assert job.ledger().isEmpty()
    arrive("b", "reservation_versions", "tickets", "settlements")  # all settlements come a second time
    with pytest.raises(Exception, match="Stopped"):
        _placement(spark, tmp_path, m.extracts, Stopping)[1]()
    job, run = _placement(spark, tmp_path, m.extracts)
    run()
    _same(job.ledger(), m.fct_payment)
    _same(job.quarantine(), m.orphan_payments)
    takings = job.venue_daily_takings(m.dim_fx_daily)
    _same(takings.drop("net_takings_usd"), _takings(m))
    by_venue = m.mart_booking_takings.groupBy("venue_key").agg(F.sum("net_takings_usd").alias("usd"))
    assert takings.groupBy("venue_key").agg(F.sum("net_takings_usd").alias("got")).join(by_venue, "venue_key").where("got <> usd").isEmpty()


def test_takings_follow_a_booking_to_its_new_date(spark, tmp_path):
    """One made-up booking is paid, moved by a later version and paid again; its old date then has no takings."""
    version = {"reservation_key": 1, "version_seq": 1, "operator_key": 10, "patron_key": 5, "lifecycle": "LIVE", "session_start_ts": "2025-03-10T10:00:00Z"}
    paid = {"movement_key": 1, "reservation_key": 1, "direction": "IN", "value": Decimal("5.25"), "iso_currency": "GBP", "moved_ts": "2025-03-01T10:00:00.123Z"}
    steps = [{"reservation_versions": [version, {**version, "reservation_key": 2, "operator_key": 99}],  # 99 is no known venue
              "money_movements": [paid, {**paid, "movement_key": 2, "reservation_key": None}, {**paid, "movement_key": 3, "reservation_key": 2}]},
             {"reservation_versions": [{**version, "version_seq": 3, "session_start_ts": "2025-03-12T10:00:00Z"}]},
             {"reservation_versions": [{**version, "version_seq": 2, "session_start_ts": "2025-03-20T10:00:00Z"}],  # late: version 3 stands
              "money_movements": [{**paid, "movement_key": 4, "direction": "OUT", "value": Decimal("1.00")}]}]
    seen = {"reservation_versions": [], "money_movements": []}
    for k, step in enumerate(steps):
        for name, rows in step.items():
            builders.extracts(spark, **{name: rows})[name].coalesce(1).write.parquet(f"{tmp_path}/in/{name}/{k}")
            seen[name] += rows
        m = Model(builders.extracts(spark, operators=[builders.OPERATOR], sites=[builders.SITE], **seen))
        job, run = _placement(spark, tmp_path, m.extracts)
        run()
        _same(job.ledger(), m.fct_payment)
        _same(job.quarantine(), m.orphan_payments)
        _same(job.venue_daily_takings(m.dim_fx_daily).drop("net_takings_usd"), _takings(m))
    got = job.venue_daily_takings(m.dim_fx_daily).collect()
    assert [(str(r.activity_date_local), r.net_takings) for r in got] == [("2025-03-12", Decimal("4.25"))]


def _streamed(spark, folder, name):
    (folder / name).mkdir()
    return spark.readStream.schema(builders.schema(name)).parquet(f"{folder}/{name}")


def test_booking_history_keeps_its_state_without_python(spark, tmp_path):
    """A state that Python reads and writes booking by booking does not keep up with a large stream."""
    plan = known_versions(_streamed(spark, tmp_path, "reservation_versions"))._jdf.queryExecution().analyzed()
    assert plan.isStreaming() and "Aggregate" in plan.toString() and "TransformWithState" not in plan.toString()


def test_payments_keep_their_state_without_python(spark, tmp_path):
    venues = builders.extracts(spark, operators=[builders.OPERATOR], sites=[builders.SITE])
    feed = lambda name: _streamed(spark, tmp_path, name)
    events = payment_events(feed("money_movements"), feed("settlements"), venues["sites"]).unionByName(
        booking_events(feed("reservation_versions"), feed("tickets"), venues["operators"]))
    plan = by_booking(events)._jdf.queryExecution().analyzed()
    assert plan.isStreaming() and "Aggregate" in plan.toString() and "TransformWithState" not in plan.toString()


def test_payments_are_kept_without_their_keys(spark, tmp_path):
    """Keys are four times as long as source ids, and a state that holds them is read and written with every batch."""
    venues = builders.extracts(spark, operators=[builders.OPERATOR], sites=[builders.SITE])
    state = by_booking(payment_events(_streamed(spark, tmp_path, "money_movements"), _streamed(spark, tmp_path, "settlements"), venues["sites"]).unionByName(
        booking_events(_streamed(spark, tmp_path, "reservation_versions"), _streamed(spark, tmp_path, "tickets"), venues["operators"])))
    assert "_key" not in state.schema.simpleString()


def test_takings_of_a_booking_with_two_venues_go_to_that_of_its_first_version(spark, tmp_path):
    """The made-up second version comes first and names another venue; the payment moves to the first version's venue and date stays."""
    version = {"reservation_key": 1, "patron_key": 5, "lifecycle": "LIVE", "session_start_ts": "2025-03-10T10:00:00Z"}
    paid = {"movement_key": 1, "reservation_key": 1, "direction": "IN", "value": Decimal("5.25"), "iso_currency": "GBP", "moved_ts": "2025-03-01T10:00:00Z"}
    steps = [{"reservation_versions": [{**version, "version_seq": 2, "operator_key": 11}], "money_movements": [paid]},
             {"reservation_versions": [{**version, "version_seq": 1, "operator_key": 10}]}]
    venues = builders.extracts(spark, operators=[builders.OPERATOR, {**builders.OPERATOR, "operator_key": 11}], sites=[builders.SITE])
    for k, step in enumerate(steps):
        for name, rows in step.items():
            builders.extracts(spark, **{name: rows})[name].coalesce(1).write.parquet(f"{tmp_path}/in/{name}/{k}")
        job, run = _placement(spark, tmp_path, venues)
        run()
    first = Model(venues).dim_venue.where("source_venue_id = '10'").first().venue_key
    got = job.venue_daily_takings(Model(venues).dim_fx_daily).collect()
    assert [(r.venue_key, str(r.activity_date_local), r.net_takings) for r in got] == [(first, "2025-03-10", Decimal("5.25"))]
