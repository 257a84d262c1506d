"""Staging one table from many operators' databases while a schema migration is under way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.schema_contract import SchemaDriftError
from tillhouse.sources.extracts import EXPECTED_COLUMNS
from tillhouse.sources.sinks import publish

COLUMNS = dict(EXPECTED_COLUMNS["reservation_versions"])

# The columns that each version of the operators' schema lacks.
SCHEMA_VERSIONS = {1: {"party_size"}, 2: set()}


def schema_version(columns: list[str]) -> int:
    """The newest schema version whose columns are all there; SchemaDriftError if there is none."""
    for version, lacking in sorted(SCHEMA_VERSIONS.items(), reverse=True):
        if set(COLUMNS) - lacking <= set(columns):
            return version
    raise SchemaDriftError(f"missing columns: {', '.join(sorted(set(COLUMNS) - set(columns)))}")


def stage_tenants(spark: SparkSession, extracts: dict[int, str], record: str) -> DataFrame:
    """Reservation versions of all operators, from one extract each, as one staged table.

    ``extracts`` maps operators to their Parquet extracts. The schema version of each operator's
    database is told by its columns and published as the table ``record`` (operator_key,
    schema_version). Extracts of one version are read together, so there are as many scans as
    versions, not as operators. A column that an extract lacks is NULL. Rows of one extract that are
    equal in all the columns that it has count once; an operator's rows depend on its own extract alone.
    """
    found = {operator: schema_version(spark.read.parquet(path).columns) for operator, path in sorted(extracts.items())}
    publish(spark.createDataFrame(list(found.items()), "operator_key bigint, schema_version int").coalesce(1), record)
    out = None
    for version in sorted(set(found.values())):
        columns = [c for c in COLUMNS if c not in SCHEMA_VERSIONS[version]]
        rows = spark.read.parquet(*[extracts[o] for o, v in found.items() if v == version]).select(*columns).distinct()
        rows = rows.select(*[(F.col(c) if c in columns else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()],
                           F.lit(version).alias("schema_version"))
        out = rows if out is None else out.unionByName(rows)
    return out.select("operator_key", "reservation_key", "version_seq", "schema_version", "party_size",
                      (F.col("price_net") + F.col("price_tax")).cast("decimal(13,2)").alias("price_gross"))
