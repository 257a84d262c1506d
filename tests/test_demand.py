"""Guest forecasts: what was known when, and the error against the mean of the weekday."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel

import builders as B
from test_model_edges import ticket, version
from tillhouse.operators import demand
from tillhouse.plans.model import Model
from tillhouse.sources.extracts import read_extracts

D = dt.date


def test_features_hold_what_was_known_at_each_cutoff(spark):
    """A made-up party of 4 grows to 6 on 5 March and is cancelled on 20 March; a ticket of 3 is seen on 1 March."""
    start = "2025-03-12T18:00:00Z"
    grown = [version(1, 1, start=start, valid="2025-02-20T10:00:00Z", party=4), version(1, 2, start=start, valid="2025-03-05T10:00:00Z", party=6),
             version(1, 3, "CANCELLED", start=start, valid="2025-03-20T10:00:00Z", party=None)]
    tables = B.extracts(spark, operators=[B.OPERATOR], sites=[B.SITE], reservation_versions=grown,
                        ticket_snapshots=[{**ticket(7, session="2025-03-12 18:00:00"), "extract_date": D(2025, 3, 1)}])
    m = Model(tables)

    def at(forecast_date, *cutoffs):
        states = demand.known_states(m.staged_versions, tables["ticket_snapshots"], forecast_date)
        rows = demand.demand_features(states, m.dim_venue, forecast_date, list(cutoffs))
        assert rows.count() == 2 * len(cutoffs) * demand.HORIZON_DAYS
        return sorted((str(r.cutoff), r.booked, r.guests) for r in rows.where("activity_date = date'2025-03-12'").collect())

    assert at(D(2025, 3, 15), D(2025, 3, 1), D(2025, 3, 6)) == [("2025-03-01", 0.0, 3.0), ("2025-03-01", 4.0, 6.0), ("2025-03-06", 3.0, 3.0), ("2025-03-06", 6.0, 6.0)]
    assert at(D(2025, 3, 25), D(2025, 3, 6)) == [("2025-03-06", 3.0, 3.0), ("2025-03-06", 6.0, 0.0)]
    assert at(D(2025, 3, 6), D(2025, 3, 6)) == [("2025-03-06", 3.0, None), ("2025-03-06", 6.0, None)]


def test_forecast_beats_the_weekday_mean_and_ignores_later_data(spark, data_dir, tmp_path):
    day, folder = D(2025, 10, 1), f"{data_dir}/sf0.01"
    m, snapshots = Model.from_folder(spark, folder), read_extracts(spark, folder, ("ticket_snapshots",))["ticket_snapshots"]
    venues = m.dim_venue.where("not is_test")
    known = demand.known_states(m.staged_versions, snapshots, day)
    found = demand.train_and_forecast(known, venues, m.unmatched_bookings, day, str(tmp_path / "kept"))
    assert found.count() == found.distinct().count() == venues.count() * demand.HORIZON_DAYS
    assert found.where("guests is null or guests < 0").count() == 0
    errors = spark.read.json(str(tmp_path / "kept" / "errors")).first()
    assert errors.guests_error <= 0.9 * errors.baseline_error
    # The kept model gives the same forecast from data that ends on the forecast date.
    cut = demand.known_states(m.staged_versions.where("valid_from_utc < timestamp_ntz'2025-10-01'"), snapshots.where("extract_date < date'2025-10-01'"), day)
    again = demand.predict(PipelineModel.load(str(tmp_path / "kept" / "model")), demand.demand_features(cut, venues, day, [day]))
    values = lambda df: {(r.venue_key, r.activity_date): round(r.guests, 6) for r in df.collect()}
    assert values(again) == values(found)
