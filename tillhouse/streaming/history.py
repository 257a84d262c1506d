"""Streaming booking history: versions arrive as a stream and close the version before them.

Versions may arrive repeatedly and out of order. The distinct versions of each booking are a
streaming aggregate, which Spark keeps as its state. When a micro-batch brings versions, the
history of their bookings is built again from that state and of no other booking, and no
earlier file is read. A booking's current history is the one of the newest batch that holds it.

The output of a batch is written under its id and replaces what was there, so a batch
replayed after a restart from the checkpoint neither loses nor repeats a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators import bookings
from tillhouse.operators.staging import VERSION_COLUMNS, stage_versions
from tillhouse.sources.extracts import EXPECTED_COLUMNS
from tillhouse.streaming.stateful import run_available

VERSION_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in EXPECTED_COLUMNS["reservation_versions"])


def known_versions(versions: DataFrame) -> DataFrame:
    """The distinct version rows of each reservation."""
    return versions.groupBy("reservation_key").agg(F.collect_set(F.struct(*VERSION_COLUMNS)).alias("versions"))


class BookingHistory:
    """Output of the history stream under one folder."""

    def __init__(self, spark: SparkSession, root: str, operators: DataFrame, versioned: str = "hopscotch"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.operators = operators
        self.versioned = versioned

    def process(self, versions: DataFrame, batch_id: int) -> None:
        """Store the history of the bookings that one micro-batch mentions; safe to run again for the same batch id."""
        rows = versions.select(F.explode("versions").alias("v")).select("v.*")
        staged = stage_versions(rows, self.operators, distinct=True)
        bookings.build_history(bookings.real_versions(staged, self.versioned)).write.mode("overwrite").parquet(
            f"{self.root}/history/batch_id={batch_id}")

    def run(self, version_stream: DataFrame, checkpoint: str) -> None:
        """Run the stream over everything available now, then stop."""
        run_available(known_versions(version_stream), self.process, checkpoint)

    def history(self) -> DataFrame:
        """Every version of every booking so far, with its validity interval."""
        rows = self.spark.read.parquet(f"{self.root}/history")
        newest = F.max("batch_id").over(Window.partitionBy("booking_key"))
        return rows.withColumn("_newest", newest).where("batch_id = _newest").select(
            *[c for c in bookings.HISTORY_COLUMNS if c != "is_inferred"])
