"""Small extracts built by the tests, with the source schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tillhouse.sources.extracts import EXPECTED_COLUMNS, OTHER_EXTRACTS

SNAPSHOT_COLUMNS = [("site_no", "bigint"), ("ticket_no", "bigint"), ("extract_date", "date")] + \
    EXPECTED_COLUMNS["tickets"][2:]
EXTRA = {"ticket_snapshots": SNAPSHOT_COLUMNS,
         "reservation_feed": [("reservation_key", "bigint"), ("version_seq", "int"), ("extract_date", "date"),
                              ("operator_key", "bigint"), ("session_start_ts", "string"), ("valid_from_ts", "string"),
                              ("lifecycle", "string"), ("party_size", "int"), ("price_net", "decimal(12,2)"), ("price_tax", "decimal(12,2)")],
         "patron_phones": [("note_key", "bigint"), ("patron_key", "bigint"), ("heard_name", "string"), ("phone", "string")],
         "profile_phones": [("site_no", "bigint"), ("profile_no", "bigint"), ("heard_name", "string"), ("phone", "string")],
         "erasure_requests": [("request_id", "bigint"), ("email", "string"), ("requested_ts", "string"),
                              ("channel", "string")]}


def schema(name: str) -> StructType:
    cols = EXPECTED_COLUMNS.get(name) or EXTRA[name]
    return StructType([StructField(c, _parse_datatype_string(t), True) for c, t in cols])


def extracts(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """Every extract, empty unless rows are given as dicts of column values."""
    out = {}
    for name in list(EXPECTED_COLUMNS) + list(OTHER_EXTRACTS):
        sch = schema(name)
        rows = [tuple(r.get(f.name) for f in sch.fields) for r in tables.get(name, [])]
        out[name] = spark.createDataFrame(rows, sch)
    return out


# One venue on each platform; both made up for the tests.
OPERATOR = {"operator_key": 10, "trading_name": " Test Lanes ", "vertical": "Bowling", "iso_country": "GB",
            "iso_currency": "GBP", "tz_name": "Europe/London", "is_sandbox": "false"}
SITE = {"site_no": 1, "site_title": "Test Kart ", "iso_country": "AU", "iso_currency": "AUD",
        "olson_tz": "Australia/Sydney", "is_training": "0"}
