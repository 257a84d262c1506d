"""Schema contracts of the landed extracts: allow added columns, stop on missing or retyped ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StringType, _parse_datatype_string

from tillhouse.sources.extracts import EXPECTED_COLUMNS


class SchemaDriftError(RuntimeError):
    """A source's extract lost a column or changed a column's type."""


def _readable_as(actual: DataType, expected: DataType) -> bool:
    if actual == expected:
        return True
    # Extracts may come as text, which staging casts strictly; numbers widen to larger ones.
    if isinstance(actual, StringType):
        return True
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return actual.scale <= expected.scale and actual.precision - actual.scale <= expected.precision - expected.scale
    widen = {"int": {"bigint"}, "smallint": {"int", "bigint"}, "tinyint": {"smallint", "int", "bigint"}}
    return expected.simpleString() in widen.get(actual.simpleString(), set())


def schema_status(spark: SparkSession, extracts: dict[str, DataFrame]) -> DataFrame:
    """One row per extract and column that is expected or present, with its status.

    Only schemas are compared, which needs no scan of the data.
    """
    rows = []
    for name, expected in EXPECTED_COLUMNS.items():
        present = {f.name: f.dataType for f in extracts[name].schema.fields}
        want = dict(expected)
        for col, typ in expected:
            if col not in present:
                rows.append((name, col, "missing"))
            elif _readable_as(present[col], _parse_datatype_string(typ)):
                rows.append((name, col, "ok"))
            else:
                rows.append((name, col, "retyped"))
        rows.extend((name, col, "added") for col in present if col not in want)
    return spark.createDataFrame(rows, "extract string, column_name string, status string")


def breaking(status: DataFrame) -> list[tuple[str, str, str]]:
    """The columns whose change stops the load of their extract, as (extract, column, status)."""
    return [tuple(r) for r in status.where("status in ('missing', 'retyped')").orderBy("extract", "column_name").collect()]
