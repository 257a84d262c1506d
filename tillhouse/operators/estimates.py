"""Approximate aggregates that stay cheap at scale.

Distinct people use mergeable HLL sketches and quantiles use Spark's approximate percentile;
both combine partially on each executor before the shuffle, so a venue holding a third of
all bookings still sends one small sketch per partition, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Sketch size (log2 of buckets) for distinct counts: relative standard error about 0.8%, and
# small sets are counted exactly from their list of hashed values.
HLL_LG_K = 14
# Accuracy of approximate percentiles: rank error at most 1/10000 of the group size.
PERCENTILE_ACCURACY = 10000


def people_per_venue_month(fct_booking: DataFrame) -> DataFrame:
    """Estimated distinct people per venue and local activity month, cancellations included."""
    b = fct_booking.select("venue_key", F.date_format("activity_date_local", "yyyy-MM").alias("month"), "person_key")
    return b.groupBy("venue_key", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_key", HLL_LG_K)).cast("bigint").alias("people"))


def lead_time_quantiles(fct_booking: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of lead time per venue, with the exact count."""
    b = fct_booking.where(F.col("lead_time_days").isNotNull())
    q = F.percentile_approx("lead_time_days", [0.5, 0.9], PERCENTILE_ACCURACY)
    g = b.groupBy("venue_key").agg(F.count(F.lit(1)).alias("bookings"), q.alias("_q"))
    return g.select("venue_key", "bookings", F.col("_q")[0].cast("bigint").alias("p50_days"),
                    F.col("_q")[1].cast("bigint").alias("p90_days"))


def net_takings_quantiles(mart: DataFrame, dim_venue: DataFrame) -> DataFrame:
    """Estimated quartiles of USD net takings per booking, per platform and vertical."""
    venues = dim_venue.select("venue_key", "vertical")
    t = mart.where(F.col("net_takings_usd").isNotNull()).join(venues, "venue_key")
    q = F.percentile_approx(F.col("net_takings_usd").cast("double"), [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    g = t.groupBy("platform", "vertical").agg(F.count(F.lit(1)).alias("bookings"), q.alias("_q"))
    return g.select("platform", "vertical", "bookings", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))


def busy_hours_by_vertical(fct_booking: DataFrame, dim_venue: DataFrame) -> DataFrame:
    """Share of live bookings starting in each local hour, per vertical.

    Counting per vertical and hour is already cheap: the grouped counts combine on each
    executor and at most 24 rows per vertical cross the shuffle, so the shares are exact.
    """
    venues = dim_venue.select("venue_key", "vertical")
    live = fct_booking.where(~F.col("is_cancelled")).select("venue_key", "activity_start_local").join(venues, "venue_key")
    counts = live.groupBy("vertical", F.hour("activity_start_local").alias("hour")).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy("vertical"))
    return counts.select("vertical", F.col("hour").cast("int").alias("hour"), (F.col("_n") / total).alias("share"))
