"""Personal data: keyed email tokens for matching, and erasure requests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import person_key
from tillhouse.functions.text import clean_email


def hmac_sha256_hex(message, secret: str):
    """Lowercase hex HMAC-SHA256 of a text column under a secret key, computed inside Spark.

    The key is padded and combined with the inner and outer pads once, on the driver; each
    row then costs two SHA-256 digests of JVM-side binary concatenations.
    """
    block = 64
    key = secret.encode("utf-8")
    if len(key) > block:
        key = hashlib.sha256(key).digest()
    key = key.ljust(block, b"\x00")
    inner_pad = bytes(b ^ 0x36 for b in key)
    outer_pad = bytes(b ^ 0x5C for b in key)
    msg = F.encode(message, "UTF-8")
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), msg), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


def email_tokens(dim_customer: DataFrame, secret: str) -> DataFrame:
    """customer_key and a keyed token of the cleaned email; no email or name leaves the job."""
    e = F.col("email")
    return dim_customer.select("customer_key",
                               F.when(e.isNotNull(), hmac_sha256_hex(e, secret)).alias("email_token"))


def requested_emails(erasure_requests: DataFrame) -> DataFrame:
    """Distinct cleaned emails of erasure requests; repeated requests act once."""
    return erasure_requests.select(clean_email("email").alias("_erase")).where(F.col("_erase").isNotNull()).distinct()


def apply_erasure(dim_customer: DataFrame, erasure_requests: DataFrame) -> DataFrame:
    """Customer records with personal fields nulled where a request's cleaned email matches.

    An erased record becomes its own unmatched person. Bookings and payments keep their
    customer keys, so no fact table changes.
    """
    # Records without an email match nothing; in the join they would all meet in one task.
    found = dim_customer.where(F.col("email").isNotNull()).join(
        requested_emails(erasure_requests), F.col("email") == F.col("_erase"), "left")
    j = found.unionByName(dim_customer.where(F.col("email").isNull()).withColumn("_erase", F.lit(None).cast("string")))
    erased = F.col("_erase").isNotNull()
    blank = F.lit(None).cast("string")
    return j.select(
        "customer_key", erased.alias("erased"),
        F.when(erased, blank).otherwise(F.col("email")).alias("email"),
        F.when(erased, blank).otherwise(F.col("first_name")).alias("first_name"),
        F.when(erased, blank).otherwise(F.col("last_name")).alias("last_name"),
        F.when(erased, person_key(blank, "customer_key")).otherwise(F.col("person_key")).alias("person_key"))


def erasure_log(dim_customer: DataFrame, erasure_requests: DataFrame) -> DataFrame:
    """One row per request with the number of customer records it erased."""
    req = erasure_requests.select("request_id", "requested_ts", "channel", clean_email("email").alias("_erase"))
    counts = dim_customer.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("_erase")).agg(
        F.count(F.lit(1)).alias("records_erased"))
    return req.join(counts, "_erase", "left").select(
        "request_id", "requested_ts", "channel", F.coalesce("records_erased", F.lit(0)).alias("records_erased"))


def without_requested(records: DataFrame, erasure_requests: DataFrame, email: str, personal: tuple[str, ...]) -> DataFrame:
    """Source or staged records with their personal fields nulled where the cleaned email was requested; every row stays."""
    known = clean_email(email).isNotNull()  # the others would all meet in one task
    found = records.where(known).join(requested_emails(erasure_requests), clean_email(email) == F.col("_erase"), "left")
    blank = {c: F.when(F.col("_erase").isNull(), F.col(c)).cast("string") for c in personal}
    return found.select(*[blank.get(c, F.col(c)).alias(c) for c in records.columns]).unionByName(records.where(F.coalesce(~known, F.lit(True))))
