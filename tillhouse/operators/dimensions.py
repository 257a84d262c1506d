"""Conformed dimensions: venues, customer records and matched people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import person_key, scoped_id, source_key

VENUE_COLUMNS = ["venue_key", "platform", "source_venue_id", "venue_name", "vertical", "country", "currency",
                 "tz", "is_test"]
CUSTOMER_COLUMNS = ["customer_key", "platform", "venue_key", "source_customer_id", "email", "first_name",
                    "last_name", "registered_at_utc"]


def conform_venues(operators: DataFrame, sites: DataFrame, versioned: str = "hopscotch",
                   snapshot: str = "apex") -> DataFrame:
    """One venue table from both platforms' staged venue lists, keyed without collisions."""
    ops = operators.select(
        source_key(versioned, "operator", "operator_key").alias("venue_key"),
        F.lit(versioned).alias("platform"),
        F.col("operator_key").cast("string").alias("source_venue_id"),
        "venue_name", "vertical", "country", "currency", "tz", "is_test")
    sts = sites.select(
        source_key(snapshot, "site", "site_no").alias("venue_key"),
        F.lit(snapshot).alias("platform"),
        F.col("site_no").cast("string").alias("source_venue_id"),
        "venue_name", "vertical", "country", "currency", "tz", "is_test")
    return ops.unionByName(sts)


def conform_customers(patrons: DataFrame, profiles: DataFrame, versioned: str = "hopscotch",
                      snapshot: str = "apex", buckets: int | None = None) -> DataFrame:
    """One customer-record table from staged patrons and profiles, without person keys.

    With ``buckets``, records are spread over so many tasks by their key, while they have only their short source ids.
    """
    values = ["email", "first_name", "last_name", "registered_at_utc"]
    records = patrons.select(
        F.lit(versioned).alias("platform"), F.lit(None).cast("bigint").alias("_site"), F.col("operator_key").alias("_venue"),
        F.col("patron_key").alias("_customer"), *values).unionByName(profiles.select(
            F.lit(snapshot).alias("platform"), F.col("site_no").alias("_site"), F.col("site_no").alias("_venue"),
            F.col("profile_no").alias("_customer"), *values))
    own = F.col("platform") == versioned
    customer = F.when(own, source_key(versioned, "patron", "_customer")).otherwise(source_key(snapshot, "profile", "_customer", scope="_site"))
    return (records.repartition(buckets, customer) if buckets else records).select(
        customer.alias("customer_key"), "platform",
        F.when(own, source_key(versioned, "operator", "_venue")).otherwise(source_key(snapshot, "site", "_venue")).alias("venue_key"),
        F.when(own, F.col("_customer").cast("string")).otherwise(scoped_id("_site", "_customer")).alias("source_customer_id"), *values)


def resolve_identity(customers: DataFrame) -> DataFrame:
    """Add person_key: records with the same cleaned email share one; others stand alone.

    A per-row expression, so it needs no shuffle, and records without an email never pile
    into one group.
    """
    return customers.withColumn("person_key", person_key("email", "customer_key"))


def summarise_people(dim_customer: DataFrame) -> DataFrame:
    """One row per person key: email, how matched, record count and platform count."""
    return dim_customer.groupBy("person_key").agg(
        F.max("email").alias("email"),
        F.when(F.max("email").isNotNull(), F.lit("email")).otherwise(F.lit("unmatched")).alias("match_method"),
        F.count(F.lit(1)).alias("customer_records"),
        F.size(F.collect_set("platform")).cast("bigint").alias("platforms"),  # a distinct count would shuffle twice
    )
