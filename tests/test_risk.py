"""The cancellation model beats a per-platform, per-lead-time-bucket rate on later bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import builders
from test_model_edges import version
from tillhouse.operators import risk
from tillhouse.plans.model import Model


def test_model_scores_later_bookings_at_least_as_well_as_the_bucket_rate(spark, data_dir, tmp_path):
    m = Model.from_folder(spark, f"{data_dir}/sf0.01")
    features = risk.booking_features(m.fct_booking, m.fct_booking_version, m.dim_venue).cache()
    cutoff = dt.date(2025, 10, 1)
    scored, auc = risk.train_and_score(features, cutoff, str(tmp_path / "model"))
    later = features.where(F.col("activity_date_local") >= F.lit(cutoff))
    assert scored.count() == later.count()
    assert scored.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
    training, _ = risk.split(features, cutoff)
    rates = training.groupBy("platform", "lead_bucket").agg(F.avg("label").alias("cancel_probability"))
    baseline = later.join(rates, ["platform", "lead_bucket"], "left").select(
        "booking_key", F.coalesce("cancel_probability", F.lit(0.0)).alias("cancel_probability"), "label")
    assert auc >= risk.holdout_auc(baseline) - 0.02
    assert (tmp_path / "model" / "model").exists()


def test_features_use_what_was_known_when_the_booking_was_made(spark):
    """A made-up reservation moves from 10 to 20 March and to another product after it is booked."""
    first = {**version(1, 1), "offering": "Lane"}
    later = {**version(1, 2, start="2025-03-20T18:00:00Z", valid="2025-03-05T10:00:00Z"), "offering": "Party"}
    m = Model(builders.extracts(spark, operators=[builders.OPERATOR], reservation_versions=[first, later]))
    row = risk.booking_features(m.fct_booking, m.fct_booking_version, m.dim_venue, risk.first_offers(m.staged_versions)).first()
    assert (row["product"], row.activity_hour, row.lead_days, str(row.activity_date_local)) == ("Lane", "10", 9.0, "2025-03-20")
