"""Guest demand: how many guests each venue will host on the coming days.

The forecast reads what stood in the books on the forecast date and learns from earlier dates how
bookings still grow, move and are cancelled before the activity. Everything that became known on or
after the forecast date is left out before anything else is worked out.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import source_key
from tillhouse.functions.times import parse_wall

HORIZON_DAYS = 28
RECENT_WEEKS = 8
FEATURES = ["booked", "weekday_mean", "daily_mean", "days_ahead", "weekday", "booked_around"]


def known_states(staged_versions: DataFrame, ticket_snapshots: DataFrame, before: dt.date,
                 versioned: str = "hopscotch", snapshot: str = "apex") -> DataFrame:
    """What was known of each booking, and when: its activity date and guests from known_from to known_to.

    Only versions written and ticket extracts taken before the date count. Each value is that of the
    highest version so far that has one; a cancelled booking has no guests.
    """
    versions = staged_versions.select(
        source_key(versioned, "operator", "operator_key").alias("venue_key"), source_key(versioned, "reservation", "reservation_key").alias("booking_key"),
        F.col("valid_from_utc").alias("known_from"), F.col("version_seq").alias("rank"), F.to_date("activity_start_local").alias("activity_date"),
        "is_cancelled", "party_size")
    day = F.col("extract_date").cast("date")
    tickets = ticket_snapshots.select(
        source_key(snapshot, "site", "site_no").alias("venue_key"), source_key(snapshot, "ticket", "ticket_no", scope="site_no").alias("booking_key"),
        day.cast("timestamp_ntz").alias("known_from"), F.unix_date(day).alias("rank"), F.to_date(parse_wall("session_local")).alias("activity_date"),
        (F.col("outcome") == "WITHDRAWN").alias("is_cancelled"), F.col("head_count").cast("int").alias("party_size"))
    rows = versions.unionByName(tickets).where(F.col("known_from") < F.lit(before).cast("timestamp_ntz"))
    order = Window.partitionBy("venue_key", "booking_key").orderBy("known_from")
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("rank", c))).over(order)[c]
    guests = F.when(latest("is_cancelled"), 0).otherwise(F.coalesce(latest("party_size"), F.lit(0)))
    return rows.select("venue_key", "known_from", F.lead("known_from").over(order).alias("known_to"),
                       latest("activity_date").alias("activity_date"), guests.alias("guests")).where("activity_date is not null")


def _known_at(cutoff: Column) -> Column:
    at = cutoff.cast("timestamp_ntz")
    return (F.col("known_from") < at) & (F.col("known_to").isNull() | (at <= F.col("known_to")))


def demand_features(states: DataFrame, venues: DataFrame, forecast_date: dt.date, cutoffs: list[dt.date]) -> DataFrame:
    """One row per venue, cutoff and each of the following days, with what was known at the cutoff.

    ``guests`` is the number of guests as known at the forecast date, for days before it, else NULL.
    """
    days = F.array(*[F.lit(c) for c in cutoffs])
    until = lambda c: F.date_add(c, HORIZON_DAYS)
    ahead = lambda c: _known_at(c) & (F.col("activity_date") >= c) & (F.col("activity_date") < until(c))
    booked = states.select("venue_key", "activity_date", "guests", F.explode(F.filter(days, ahead)).alias("cutoff")).groupBy(
        "venue_key", "cutoff", "activity_date").agg(F.sum("guests").alias("booked"))
    hosted = states.where(_known_at(F.lit(forecast_date)) & (F.col("activity_date") < F.lit(forecast_date))).groupBy(
        "venue_key", "activity_date").agg(F.sum("guests").alias("guests"))
    recent = lambda c: (F.col("activity_date") < c) & (F.col("activity_date") >= F.date_sub(c, 7 * RECENT_WEEKS))
    weekdays = hosted.select("venue_key", F.dayofweek("activity_date").alias("weekday"), "guests", F.explode(F.filter(days, recent)).alias("cutoff")).groupBy(
        "venue_key", "cutoff", "weekday").agg((F.sum("guests") / RECENT_WEEKS).alias("weekday_mean"))
    grid = venues.select("venue_key", F.explode(days).alias("cutoff")).select(
        "venue_key", "cutoff", F.explode(F.sequence("cutoff", F.date_add("cutoff", HORIZON_DAYS - 1))).alias("activity_date"))
    rows = grid.withColumns({"weekday": F.dayofweek("activity_date"), "days_ahead": F.datediff("activity_date", "cutoff")}).join(
        booked, ["venue_key", "cutoff", "activity_date"], "left").join(
        weekdays, ["venue_key", "cutoff", "weekday"], "left").join(hosted, ["venue_key", "activity_date"], "left")
    rows = rows.fillna(0, ["booked", "weekday_mean"])
    venue = Window.partitionBy("venue_key", "cutoff")  # HORIZON_DAYS rows each
    near = venue.orderBy("days_ahead").rowsBetween(-3, 3)
    past = F.col("activity_date") < F.lit(forecast_date)
    return rows.select(
        "venue_key", "cutoff", "activity_date", *[F.col(c).cast("double").alias(c) for c in ("booked", "weekday_mean", "days_ahead", "weekday")],
        F.avg("weekday_mean").over(venue).alias("daily_mean"), F.avg(F.col("booked").cast("double")).over(near).alias("booked_around"),
        F.when(past, F.coalesce("guests", F.lit(0))).cast("double").alias("guests"))


def training_cutoffs(forecast_date: dt.date, weeks: int) -> list[dt.date]:
    """Earlier forecast dates, a week apart, whose whole horizon has passed."""
    return [forecast_date - dt.timedelta(days=HORIZON_DAYS + 7 * k) for k in range(weeks)]


def train(rows: DataFrame) -> PipelineModel:
    """Fits the guests that come beyond those booked, by absolute error."""
    trees = GBTRegressor(labelCol="growth", predictionCol="predicted_growth", lossType="absolute", maxIter=30, maxDepth=4, stepSize=0.2, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(
        rows.withColumn("growth", F.col("guests") - F.col("booked")))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The forecast for every row given, with the mean of its weekday as the baseline to beat."""
    guests = F.greatest(F.lit(0.0), F.col("booked") + F.col("predicted_growth"))
    return model.transform(rows).select("venue_key", "activity_date", guests.alias("guests"), F.col("weekday_mean").alias("baseline"))


def forecast_errors(forecast: DataFrame, fct_booking: DataFrame) -> DataFrame:
    """Absolute errors of forecast and baseline, added up, against the live bookings as they stand now."""
    hosted = fct_booking.where(~F.col("is_cancelled")).groupBy(
        "venue_key", F.col("activity_date_local").alias("activity_date")).agg(F.sum("party_size").alias("_hosted"))
    error = lambda c: F.sum(F.abs(F.col(c) - F.coalesce("_hosted", F.lit(0)))).alias(f"{c}_error")
    return forecast.join(hosted, ["venue_key", "activity_date"], "left").agg(error("guests"), error("baseline"))


def train_and_forecast(states: DataFrame, venues: DataFrame, fct_booking: DataFrame, forecast_date: dt.date,
                       model_path: str, weeks: int = 26) -> DataFrame:
    """Guests per venue and day from the forecast date on; features, model and errors are kept at model_path."""
    spark = states.sparkSession
    demand_features(states, venues, forecast_date, [forecast_date, *training_cutoffs(forecast_date, weeks)]).write.parquet(f"{model_path}/features")
    rows = spark.read.parquet(f"{model_path}/features")
    coming = F.col("cutoff") == F.lit(forecast_date)
    model = train(rows.where(~coming))
    model.save(f"{model_path}/model")
    predict(model, rows.where(coming)).write.parquet(f"{model_path}/forecast")
    forecast = spark.read.parquet(f"{model_path}/forecast")
    forecast_errors(forecast, fct_booking).write.json(f"{model_path}/errors")
    logging.getLogger(__name__).info("guest forecast from %s: %s", forecast_date, spark.read.json(f"{model_path}/errors").first())
    return forecast.select("venue_key", "activity_date", "guests")
