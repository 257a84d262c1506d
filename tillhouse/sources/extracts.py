"""The nine source extracts of the warehouse, plus the inputs of the optional jobs.

Extracts are read by name from a folder that holds one Parquet dataset per extract
(``<folder>/<name>.parquet``). Columns are selected by name, so extra source columns are
carried but never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw table name, under which each extract lands, and the extract it comes from.
RAW_TABLES = {
    "hopscotch_operators": "operators",
    "hopscotch_patrons": "patrons",
    "hopscotch_reservation_versions": "reservation_versions",
    "hopscotch_money_movements": "money_movements",
    "apex_sites": "sites",
    "apex_profiles": "profiles",
    "apex_tickets": "tickets",
    "apex_settlements": "settlements",
    "rates_daily": "rates_daily",
}

# Expected columns and types of each extract, in source order.
EXPECTED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "operators": [("operator_key", "bigint"), ("trading_name", "string"), ("vertical", "string"),
                  ("iso_country", "string"), ("iso_currency", "string"), ("tz_name", "string"),
                  ("is_sandbox", "string")],
    "patrons": [("patron_key", "bigint"), ("operator_key", "bigint"), ("contact_email", "string"),
                ("given_name", "string"), ("family_name", "string"), ("registered_ts", "string")],
    "reservation_versions": [("reservation_key", "bigint"), ("version_seq", "int"), ("operator_key", "bigint"),
                             ("patron_key", "bigint"), ("offering", "string"), ("session_start_ts", "string"),
                             ("booked_ts", "string"), ("valid_from_ts", "string"), ("lifecycle", "string"),
                             ("party_size", "int"), ("price_net", "decimal(12,2)"), ("price_tax", "decimal(12,2)"),
                             ("iso_currency", "string")],
    "money_movements": [("movement_key", "bigint"), ("reservation_key", "bigint"), ("direction", "string"),
                        ("value", "decimal(12,2)"), ("iso_currency", "string"), ("moved_ts", "string"),
                        ("rail", "string"), ("memo", "string")],
    "sites": [("site_no", "bigint"), ("site_title", "string"), ("iso_country", "string"),
              ("iso_currency", "string"), ("olson_tz", "string"), ("is_training", "string")],
    "profiles": [("site_no", "bigint"), ("profile_no", "bigint"), ("mail", "string"), ("first", "string"),
                 ("surname", "string"), ("joined_local", "string")],
    "tickets": [("site_no", "bigint"), ("ticket_no", "bigint"), ("profile_no", "bigint"),
                ("opened_local", "string"), ("session_local", "string"), ("product_label", "string"),
                ("head_count", "int"), ("gross_minor", "bigint"), ("outcome", "string"),
                ("withdrawn_local", "string")],
    "settlements": [("site_no", "bigint"), ("settle_no", "bigint"), ("ticket_no", "bigint"),
                    ("settle_value", "decimal(12,2)"), ("settle_local", "string"), ("instrument", "string")],
    "rates_daily": [("as_of", "date"), ("base_ccy", "string"), ("quote_ccy", "string"),
                    ("usd_per_unit", "decimal(18,6)")],
}

WAREHOUSE_EXTRACTS = tuple(RAW_TABLES.values())

# Inputs of the jobs beyond the rebuild: daily change extracts, noted phone numbers and erasure requests.
OTHER_EXTRACTS = ("ticket_snapshots", "reservation_feed", "patron_phones", "profile_phones", "erasure_requests")


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract as Spark reads it from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_extracts(spark: SparkSession, folder: str, names=WAREHOUSE_EXTRACTS) -> dict[str, DataFrame]:
    """The named extracts of a folder, lazily, keyed by extract name."""
    return {n: read_extract(spark, folder, n) for n in names}
