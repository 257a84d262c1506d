"""Cancellation risk: learn from past bookings how likely a booking is to be cancelled.

Features use only what is known when the booking is made: platform, venue, vertical,
product, the first version's party size and price, lead time and calendar fields of the
booking and activity times. Training and scoring are Spark ML pipelines, so both run
distributed over the bookings.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import source_key
from tillhouse.operators.reports import lead_time_bucket

# Months are left out: a model trained on earlier months scores later, unseen ones.
CATEGORICAL = ["platform_lead", "platform", "venue_key", "vertical", "product", "lead_bucket", "booked_weekday",
               "activity_weekday", "activity_hour"]
NUMERIC = ["first_party_size", "first_price", "lead_days", "booked_hour", "party_missing"]


def first_offers(staged_versions: DataFrame, versioned: str = "hopscotch") -> DataFrame:
    """What each reservation was for when it was made: product and session time of its first version."""
    first = staged_versions.groupBy("reservation_key").agg(F.min(F.struct("version_seq", "product", "activity_start_local")).alias("first"))
    return first.select(source_key(versioned, "reservation", "reservation_key").alias("booking_key"),
                        F.col("first.product").alias("_product"), F.col("first.activity_start_local").alias("_start"))


def booking_features(fct_booking: DataFrame, fct_booking_version: DataFrame, dim_venue: DataFrame, offers: DataFrame | None = None) -> DataFrame:
    """One row per booking with its label and booking-time features.

    ``offers`` (``first_offers``) replaces the latest product and session time by the first ones, where
    a booking has versions. The activity date, by which bookings are split, stays the latest.
    """
    if offers is not None:
        start = F.coalesce("_start", "activity_start_local")
        fct_booking = fct_booking.join(offers, "booking_key", "left").withColumns({
            "product": F.coalesce("_product", "product"), "activity_start_local": start,
            "lead_time_days": F.datediff(F.to_date(start), F.to_date("booked_at_local")).cast("bigint")}).drop("_product", "_start")
    first = fct_booking_version.where(F.col("version_no") == 1).groupBy("booking_key").agg(
        F.min("party_size").alias("_party"), F.min("price_gross").alias("_price"))
    venues = dim_venue.select("venue_key", "vertical")
    b = fct_booking.join(first, "booking_key", "left").join(venues, "venue_key", "left")

    def text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("(none)"))

    return b.select(
        "booking_key", "activity_date_local",
        F.col("is_cancelled").cast("double").alias("label"),
        text("platform").alias("platform"), text("venue_key").alias("venue_key"), text("vertical").alias("vertical"),
        text("product").alias("product"),
        lead_time_bucket("lead_time_days").alias("lead_bucket"),
        F.concat_ws("|", text("platform"), lead_time_bucket("lead_time_days")).alias("platform_lead"),
        F.dayofweek("booked_at_local").cast("string").alias("booked_weekday"),
        F.dayofweek("activity_start_local").cast("string").alias("activity_weekday"),
        F.hour("activity_start_local").cast("string").alias("activity_hour"),
        F.coalesce(F.col("_party").cast("double"), F.lit(0.0)).alias("first_party_size"),
        F.coalesce(F.col("_price").cast("double"), F.lit(0.0)).alias("first_price"),
        F.coalesce(F.col("lead_time_days").cast("double"), F.lit(0.0)).alias("lead_days"),
        F.coalesce(F.hour("booked_at_local").cast("double"), F.lit(0.0)).alias("booked_hour"),
        F.col("_party").isNull().cast("double").alias("party_missing"),
    )


def _pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.02,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def split(features: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Training rows (activity before the cutoff, labelled) and rows to score (on or after it)."""
    d = F.col("activity_date_local")
    return (features.where((d < F.lit(cutoff)) & F.col("label").isNotNull()), features.where(d >= F.lit(cutoff)))


def train(training: DataFrame) -> PipelineModel:
    """Fit the cancellation model."""
    return _pipeline().fit(training)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """booking_key, cancel_probability and the label, for every row given."""
    p = model.transform(rows)
    return p.select("booking_key", vector_to_array("probability")[1].alias("cancel_probability"), "label")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scored rows that have a label."""
    labelled = scored.where(F.col("label").isNotNull())
    ev = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label",
                                       metricName="areaUnderROC")
    return float(ev.evaluate(labelled))


def train_and_score(features: DataFrame, cutoff: dt.date, model_path: str | None = None) -> tuple[DataFrame, float]:
    """Train before the cutoff, score the rest; keep the model and its holdout AUC at model_path."""
    if model_path:
        # Training passes over the features many times; stored, they are worked out once.
        features.write.mode("overwrite").parquet(f"{model_path}/features")
        features = features.sparkSession.read.parquet(f"{model_path}/features")
    training, later = split(features, cutoff)
    model = train(training)
    scored = score(model, later)
    auc = holdout_auc(scored)
    logging.getLogger(__name__).info("cancellation model holdout AUC %.4f (cutoff %s)", auc, cutoff)
    if model_path:
        model.write().overwrite().save(f"{model_path}/model")
        spark = features.sparkSession
        spark.createDataFrame([(cutoff.isoformat(), auc)], "cutoff string, holdout_auc double").coalesce(1) \
            .write.mode("overwrite").json(f"{model_path}/metrics")
    return scored.select("booking_key", "cancel_probability"), auc
