"""Booking pace, landed states and staging across schema versions, worked by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import builders as B
from tillhouse.operators.schema_contract import SchemaDriftError
from tillhouse.plans import queries
from tillhouse.plans.tenants import stage_tenants
from tillhouse.sources.sinks import read_table
from test_model_edges import version

START = dt.datetime(2025, 3, 31, 12)


def test_operators_of_different_schema_versions_are_staged_together(spark, tmp_path):
    """Operator 1 still lacks party_size, so two of its rows are equal; operator 2 has the column."""
    rows = {1: [version(5, 1, party=2), version(5, 1, party=3), version(5, 1, net="1.00")], 2: [version(6, 1, party=4), version(6, 1, party=4), version(6, 1, party=None)]}
    table = lambda operator: B.extracts(spark, reservation_versions=[{**r, "operator_key": operator} for r in rows[operator]])["reservation_versions"]
    table(1).drop("party_size").write.parquet(f"{tmp_path}/1")
    table(2).write.parquet(f"{tmp_path}/2")
    stage = lambda: stage_tenants(spark, {o: f"{tmp_path}/{o}" for o in (1, 2)}, f"{tmp_path}/record")
    values = lambda df: sorted(map(str, map(tuple, df.select("operator_key", "schema_version", "party_size", "price_gross").collect())))
    before = values(stage())
    assert before == sorted(map(str, [(1, 1, None, Decimal("12.00")), (1, 1, None, Decimal("3.00")), (2, 2, 4, Decimal("12.00")), (2, 2, None, Decimal("12.00"))]))
    assert sorted(map(tuple, read_table(spark, f"{tmp_path}/record").collect())) == [(1, 1), (2, 2)]
    table(1).write.mode("overwrite").parquet(f"{tmp_path}/1")  # the migration reaches operator 1
    after = values(stage())
    assert [r for r in after if r.startswith("(2")] == [r for r in before if r.startswith("(2")] and len(after) == 5
    assert sorted(map(tuple, read_table(spark, f"{tmp_path}/record").collect())) == [(1, 2), (2, 2)]
    table(1).drop("price_net").write.mode("overwrite").parquet(f"{tmp_path}/1")
    with pytest.raises(SchemaDriftError, match="price_net"):
        stage()
