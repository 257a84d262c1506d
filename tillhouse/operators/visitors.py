"""People across venues and months: which venues share them, and how many come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def venue_overlap(scope: DataFrame) -> DataFrame:
    """For each pair of venues with a common person: how many they share, and how many people each has.

    ``scope`` holds bookings with venue_key, platform and person_key; bookings without a person are
    left out. People are first reduced to the set of venues they booked at, and people with equal
    sets are counted together, so pairs are formed once for each set and never for each person.
    """
    visits = scope.where(F.col("person_key").isNotNull()).groupBy("person_key").agg(
        F.array_sort(F.collect_set(F.struct("venue_key", "platform"))).alias("venues"))
    sets = visits.groupBy("venues").agg(F.count(F.lit(1)).alias("people"))
    later = lambda i: F.transform(F.slice("venues", i + 2, F.size("venues")), lambda b: F.struct(F.get("venues", i).alias("a"), b.alias("b")))
    pairs = F.flatten(F.transform("venues", lambda _, i: later(i)))
    shared = sets.where(F.size("venues") > 1).select("people", F.explode(pairs).alias("pair")).groupBy("pair").agg(
        F.sum("people").alias("shared_people"))
    totals = sets.select("people", F.explode("venues").alias("v")).groupBy(F.col("v.venue_key").alias("venue")).agg(F.sum("people").alias("people"))
    side = lambda name: totals.select(F.col("venue").alias(f"venue_{name}"), F.col("people").alias(f"people_{name}"))
    return shared.select(F.col("pair.a.venue_key").alias("venue_a"), F.col("pair.b.venue_key").alias("venue_b"), "shared_people",
                         (F.col("pair.a.platform") != F.col("pair.b.platform")).alias("cross_platform")).join(
        side("a"), "venue_a").join(side("b"), "venue_b").select(
        "venue_a", "venue_b", "shared_people", "people_a", "people_b", "cross_platform")


def return_cohorts(visits: DataFrame) -> DataFrame:
    """People, visits and takings by month of the first visit and months since then.

    ``visits`` holds person_key, activity_date_local and net_takings_usd. Each person's visits are
    first added up by month; the first of these months is the cohort.
    """
    month = F.trunc("activity_date_local", "month")
    monthly = visits.groupBy("person_key", month.alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("net_takings_usd").alias("usd"))
    first = F.min("month").over(Window.partitionBy("person_key"))
    since = (F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")
    return monthly.withColumn("first", first).groupBy(
        F.date_format("first", "yyyy-MM").alias("cohort"), since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("people"), F.sum("visits").alias("visits"),
        F.round(F.sum("usd"), 2).cast("decimal(38,2)").alias("net_takings_usd"))
