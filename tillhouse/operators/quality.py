"""Data-quality checks over the built model, the quality report and the gate.

Each check yields one row (severity, check_name, failures). Checks are built from a few
rule kinds (surplus keys, rows matching a predicate, missing references), and the rules that
read the same table are evaluated in one aggregate, so each table is scanned once per group
of checks rather than once per check. A predicate that is NULL never counts as a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import packed

ERROR, WARN = "error", "warn"
PASS_MESSAGE = "all error-level checks passed"
FAIL_PREFIX = "Data quality checks failed: "


def count_where(pred: Column) -> Column:
    """Rows where the predicate is true (NULL does not count)."""
    return F.count_if(pred)


def evaluate(df: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate several (severity, check_name, aggregate) rules over df in one aggregate."""
    agg = df.agg(*[expr.alias(f"_r{i}") for i, (_, _, expr) in enumerate(rules)])
    rows = [F.struct(F.lit(sev).alias("severity"), F.lit(name).alias("check_name"),
                     F.coalesce(F.col(f"_r{i}").cast("bigint"), F.lit(0).cast("bigint")).alias("failures"))
            for i, (sev, name, _) in enumerate(rules)]
    return agg.select(F.inline(F.array(*rows)))


def surplus(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Check that counts rows minus distinct keys; a NULL key, or a key tuple holding a NULL, is a distinct value."""
    return evaluate(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), [(ERROR, name, F.sum(F.col("_n") - 1))])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_uniqueness_checks(dim_venue, dim_customer, fct_booking, fct_booking_version, fct_payment, dim_fx_daily):
    """Every core table's key is unique, counting surplus rows."""
    return _union([
        surplus(dim_venue, "dim_venue key unique", "venue_key"),
        surplus(dim_customer, "dim_customer key unique", "customer_key"),
        surplus(fct_booking, "fct_booking key unique", "booking_key"),
        surplus(fct_booking_version, "fct_booking_version key unique", "booking_key", "version_no"),
        surplus(fct_payment.select(packed("payment_key").alias("payment_key")), "fct_payment key unique", "payment_key"),
        surplus(dim_fx_daily, "dim_fx_daily key unique", "rate_date", "currency"),
    ])


def _bookings_with_venue(fct_booking: DataFrame, dim_venue: DataFrame) -> DataFrame:
    v = dim_venue.select(F.col("venue_key").alias("_v_key"), F.col("currency").alias("_v_currency"))
    return fct_booking.select("venue_key", "currency").join(v, F.col("venue_key") == F.col("_v_key"), "left")


def _bookings_with_customer(fct_booking: DataFrame, dim_customer: DataFrame) -> DataFrame:
    c = dim_customer.select(packed("customer_key").alias("_c_key"), F.col("venue_key").alias("_c_venue"))
    return fct_booking.select(packed("customer_key").alias("customer_key"), "venue_key").join(c, F.col("customer_key") == F.col("_c_key"), "left")


def referential_checks(fct_booking: DataFrame, dim_venue: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Bookings point to existing venues and customers, and the customer belongs to the venue.

    A left join serves as the existence test: an unmatched booking (NULL key included) has a
    NULL right side, and such rows are counted once each.
    """
    bv = _bookings_with_venue(fct_booking, dim_venue)
    bc = _bookings_with_customer(fct_booking, dim_customer)
    return _union([
        evaluate(bv, [(ERROR, "booking has venue", count_where(F.col("_v_key").isNull()))]),
        evaluate(bc, [(ERROR, "booking has customer", count_where(F.col("_c_key").isNull())),
                      (ERROR, "customer belongs to booking venue",
                       count_where(F.col("_c_key").isNotNull() & (F.col("_c_venue") != F.col("venue_key"))))]),
    ])


def required_value_checks(dim_venue: DataFrame, fct_booking: DataFrame, mart: DataFrame) -> DataFrame:
    """Venues have zone and currency, bookings both activity clocks, and every booking a rate."""
    return _union([
        evaluate(dim_venue, [(ERROR, "venue has timezone and currency",
                              count_where(F.col("tz").isNull() | F.col("currency").isNull()))]),
        evaluate(fct_booking, [(ERROR, "booking has local activity time",
                                count_where(F.col("activity_start_local").isNull() | F.col("activity_start_utc").isNull()))]),
        evaluate(mart, [(ERROR, "FX rate exists for every activity date", count_where(F.col("fx_rate").isNull()))]),
    ])


def time_order_checks(fct_booking: DataFrame) -> DataFrame:
    """In UTC, bookings are made before the activity and cancelled after being made; equal passes."""
    return evaluate(fct_booking, [
        (ERROR, "booked before activity", count_where(F.col("booked_at_utc") > F.col("activity_start_utc"))),
        (ERROR, "cancelled after booked", count_where(F.col("cancelled_at_utc") < F.col("booked_at_utc"))),
    ])


def currency_agreement_checks(fct_booking: DataFrame, dim_venue: DataFrame, fct_payment: DataFrame) -> DataFrame:
    """Bookings use their venue's currency and payments their booking's currency."""
    bv = _bookings_with_venue(fct_booking, dim_venue)
    b = fct_booking.select("booking_key", F.col("currency").alias("_b_currency"))
    pb = fct_payment.select("booking_key", "currency").join(b, "booking_key")
    return _union([
        evaluate(bv, [(ERROR, "booking currency = venue currency", count_where(F.col("currency") != F.col("_v_currency")))]),
        evaluate(pb, [(ERROR, "payment currency = booking currency", count_where(F.col("currency") != F.col("_b_currency")))]),
    ])


def stale_rate_check(dim_fx_daily: DataFrame, limit_days: int = 5) -> DataFrame:
    """No daily rate is carried forward more than the limit; five unpublished days pass, six fail."""
    return evaluate(dim_fx_daily, [
        (ERROR, f"FX rate not stale (carried > {limit_days} days)",
         count_where(F.datediff("rate_date", "published_on") > limit_days))])


def version_integrity_checks(fct_booking_version: DataFrame, fct_booking: DataFrame) -> DataFrame:
    """History numbering, one current version per booking, status agreement, no reinstatement.

    The history is reduced once to per-booking figures, which both the numbering check and
    the join to bookings use; the join therefore never fans out over versions. Reinstatements
    are counted as pairs (a cancelled version, a later live one) without building the pairs:
    each live version adds the number of cancelled versions numbered below it.
    """
    h = fct_booking_version
    cur = F.col("is_current")
    per_booking = h.groupBy("booking_key").agg(
        F.min("version_no").alias("_min"), F.max("version_no").alias("_max"), F.count(F.lit(1)).alias("_n"),
        F.count_if(cur).alias("_cur"),
        F.count_if(cur & F.col("is_cancelled")).alias("_cur_cancelled"),
        F.count_if(cur & ~F.col("is_cancelled")).alias("_cur_live"),
    )
    joined = fct_booking.select("booking_key", "is_cancelled").join(per_booking, "booking_key", "left")
    mismatched = (F.when(F.col("is_cancelled"), F.col("_cur_live"))
                  .when(~F.col("is_cancelled"), F.col("_cur_cancelled")).otherwise(F.lit(0)))
    earlier = Window.partitionBy("booking_key").orderBy("version_no").rangeBetween(Window.unboundedPreceding, -1)
    cancelled_before = F.sum(F.col("is_cancelled").cast("int")).over(earlier)
    reinstated = h.select("is_cancelled", F.coalesce(cancelled_before, F.lit(0)).alias("_before")).where(
        ~F.col("is_cancelled"))
    return _union([
        evaluate(per_booking, [(ERROR, "versions numbered 1..n without gaps",
                                count_where((F.col("_max") != F.col("_n")) | (F.col("_min") != 1)))]),
        evaluate(joined, [
            (ERROR, "exactly one current version per booking", count_where(F.coalesce(F.col("_cur"), F.lit(0)) != 1)),
            (ERROR, "current version status = booking status", F.sum(F.coalesce(mismatched, F.lit(0)))),
        ]),
        evaluate(reinstated, [(ERROR, "cancelled bookings are never reinstated", F.sum("_before"))]),
    ])


def payment_sign_checks(fct_payment: DataFrame, mart: DataFrame) -> DataFrame:
    """Collections are positive and refunds negative; no booking is refunded more than collected."""
    t, a = F.col("payment_type"), F.col("amount")
    return _union([
        evaluate(fct_payment, [(ERROR, "collections positive, refunds negative",
                                count_where(((t == "collection") & (a <= 0)) | ((t == "refund") & (a >= 0))))]),
        evaluate(mart, [(ERROR, "refunds do not exceed collections", count_where(F.col("refunded") > F.col("collected")))]),
    ])


def takings_vs_price_checks(mart: DataFrame, fct_booking: DataFrame, versioned: str = "hopscotch",
                            snapshot: str = "apex") -> DataFrame:
    """Ticket collections equal the price; live unrefunded reservations net exactly to their price."""
    b = fct_booking.select("booking_key", F.col("platform").alias("_platform"),
                           F.col("is_cancelled").alias("_cancelled"), "price_gross")
    j = mart.select("booking_key", "collected", "refunded", "net_takings").join(b, "booking_key")
    return evaluate(j, [
        (ERROR, f"{snapshot}: money collected = ticket value",
         count_where((F.col("_platform") == snapshot) & (F.col("collected") != F.col("price_gross")))),
        (ERROR, f"{versioned}: live booking with no refund nets to price",
         count_where((F.col("_platform") == versioned) & ~F.col("_cancelled") & (F.col("refunded") == 0)
                     & (F.col("net_takings") != F.col("price_gross")))),
    ])


def money_conservation_check(staged_movements: DataFrame, staged_settlements: DataFrame, fct_payment: DataFrame,
                             orphan_payments: DataFrame) -> DataFrame:
    """All staged money reaches the ledger or the quarantine; sums run across currencies.

    Staged amounts and placed amounts are stacked with opposite signs and summed once, so an
    empty side counts as zero and a build without orphans passes.
    """
    signed = (staged_movements.select(F.col("amount").alias("_a"))
              .unionByName(staged_settlements.select(F.col("amount").alias("_a")))
              .unionByName(fct_payment.select((-F.col("amount")).alias("_a")))
              .unionByName(orphan_payments.select((-F.col("amount")).alias("_a"))))
    return evaluate(signed, [(ERROR, "no money lost between staging and core",
                              F.when(F.coalesce(F.sum("_a"), F.lit(0)) != 0, F.lit(1)).otherwise(F.lit(0)))])


def warning_checks(orphan_payments: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Non-blocking warnings: quarantined payments and customers with no usable email."""
    return _union([
        evaluate(orphan_payments, [(WARN, "payments quarantined (booking not in extract)", F.count(F.lit(1)))]),
        evaluate(dim_customer, [(WARN, "customers with no usable email (cannot be matched)",
                                 count_where(F.col("email").isNull()))]),
    ])


def check_groups(model, stale_days: int = 5) -> dict[str, DataFrame]:
    """The checks over a model's tables, by group; each group is one small plan."""
    m = model
    s = m.settings
    return {
        "key_uniqueness": key_uniqueness_checks(m.dim_venue, m.dim_customer, m.fct_booking, m.fct_booking_version,
                                                m.fct_payment, m.dim_fx_daily),
        "referential": referential_checks(m.fct_booking, m.dim_venue, m.dim_customer),
        "required_value": required_value_checks(m.dim_venue, m.fct_booking, m.mart_booking_takings),
        "time_order": time_order_checks(m.fct_booking),
        "currency_agreement": currency_agreement_checks(m.fct_booking, m.dim_venue, m.fct_payment),
        "stale_rate": stale_rate_check(m.dim_fx_daily, stale_days),
        "version_integrity": version_integrity_checks(m.fct_booking_version, m.fct_booking),
        "payment_sign": payment_sign_checks(m.fct_payment, m.mart_booking_takings),
        "takings_vs_price": takings_vs_price_checks(m.mart_booking_takings, m.fct_booking, s.versioned_platform,
                                                    s.snapshot_platform),
        "money_conservation": money_conservation_check(m.staged_movements, m.staged_settlements, m.fct_payment,
                                                       m.orphan_payments),
        "warning": warning_checks(m.orphan_payments, m.dim_customer),
    }


def all_checks(model, stale_days: int = 5) -> DataFrame:
    """The 28 checks over a model's tables."""
    return _union(list(check_groups(model, stale_days).values()))


def quality_report(checks: DataFrame) -> DataFrame:
    """Checks with a status: 'ok' at zero, else 'FAIL' for errors and 'note' for warnings.

    Non-ok rows come first, then rows are ordered by severity and check name.
    """
    status = (F.when(F.col("failures") == 0, F.lit("ok")).when(F.col("severity") == ERROR, F.lit("FAIL"))
              .otherwise(F.lit("note")))
    return checks.select("severity", "check_name", "failures", status.alias("status")).orderBy(
        (F.col("status") == "ok"), "severity", "check_name")


def failing_errors(report: DataFrame) -> DataFrame:
    """The error-level checks that failed."""
    return report.where((F.col("severity") == ERROR) & (F.col("failures") > 0))


def quality_gate(report: DataFrame) -> DataFrame:
    """One row 'all error-level checks passed', or a job that fails listing the failed checks.

    The failure is raised inside Spark when the row is computed, so any action on the result
    (including an export that depends on it) stops.
    """
    failed = failing_errors(report).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_join(F.sort_array(F.collect_list("check_name")), "; ").alias("_names"))
    status = F.when(F.col("_n") == 0, F.lit(PASS_MESSAGE)).otherwise(
        F.raise_error(F.concat(F.lit(FAIL_PREFIX), F.col("_names"))).cast("string"))
    return failed.select(status.alias("dq_status"))
