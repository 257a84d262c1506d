"""The rebuild is repeatable, exports only after the gate passes, and lands raw text with lineage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import builders
import compare
from tillhouse.operators.analytics import prepaid_balance_by_month
from tillhouse.operators.quality import quality_report
from tillhouse.operators.schema_contract import SchemaDriftError
from tillhouse.plans import queries
from tillhouse.plans.model import CORE_TABLES, STAGED_TABLES, Model
from tillhouse.plans.warehouse import ANSWER_FILES, DataQualityError, Warehouse
from tillhouse.sources.extracts import WAREHOUSE_EXTRACTS, read_extracts
from tillhouse.sources.sinks import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_two_rebuilds_give_the_same_tables(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = _rows(wh.rebuild(f"{data_dir}/sf0.001"))
    tables = _rows(wh.table("fct_booking"))
    second = _rows(wh.rebuild(f"{data_dir}/sf0.001"))
    assert tables == _rows(wh.table("fct_booking"))
    assert first == second and len(first) == 28
    for name in ANSWER_FILES:
        files = [f for f in os.listdir(tmp_path / "wh" / "answers" / name) if f.endswith(".csv")]
        assert len(files) == 1
    raw = wh.raw_extracts()["tickets"]
    assert dict(raw.dtypes)["gross_minor"] == "string" and "_source_file" in raw.columns
    assert raw.count() == spark.read.parquet(f"{data_dir}/sf0.001/tickets.parquet").count()


def test_failed_gate_writes_no_answers(spark, data_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(DataQualityError, match="Data quality checks failed: "):
        wh.rebuild(f"{data_dir}/odd")
    assert not (tmp_path / "wh" / "answers").exists()
    report = quality_report(read_table(spark, str(tmp_path / "wh" / "dq" / "results")))
    assert report.where(F.col("status") == "FAIL").count() > 0


def test_csv_and_parquet_extracts_give_the_same_tables(spark, data_dir, tmp_path):
    """One memo is made up, with a line break, quotes and a comma."""
    source = read_extracts(spark, f"{data_dir}/sf0.001")
    source["money_movements"] = source["money_movements"].withColumn(
        "memo", F.when(F.col("movement_key") % 7 == 0, F.lit('paid "late",\nin two parts')).otherwise(F.col("memo")))
    for name in WAREHOUSE_EXTRACTS:
        text = [c for c, kind in source[name].dtypes if kind == "string"]
        source[name] = source[name].withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})  # in CSV, both are an empty field
        source[name].write.parquet(f"{tmp_path}/in/{name}.parquet")
        source[name].write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
            f"{tmp_path}/in/{name}.csv")
    built = {}
    for kind in ("parquet", "csv"):
        wh = Warehouse(spark, f"{tmp_path}/{kind}")
        wh.land(f"{tmp_path}/in", kind)
        wh.publish_core(Model(wh.raw_extracts()))
        built[kind] = wh
    assert built["csv"].table("fct_payment").where("memo like '%\n%'").count() > 0
    for name in (*STAGED_TABLES, *CORE_TABLES):
        problem = compare.diff(*[[tuple(r) for r in built[kind].table(name).collect()] for kind in ("csv", "parquet")])
        assert not problem, (name, problem)


def test_a_changed_schema_stops_only_its_own_extract(spark, tmp_path):
    tables = builders.extracts(spark, operators=[builders.OPERATOR], sites=[builders.SITE])
    for name in WAREHOUSE_EXTRACTS:
        tables[name].write.parquet(f"{tmp_path}/in/{name}.parquet")
    wh = Warehouse(spark, f"{tmp_path}/wh")
    wh.land(f"{tmp_path}/in")
    tables["sites"].drop("olson_tz").write.mode("overwrite").parquet(f"{tmp_path}/in/sites.parquet")
    tables["operators"].union(tables["operators"]).write.mode("overwrite").parquet(f"{tmp_path}/in/operators.parquet")
    with pytest.raises(SchemaDriftError, match="sites.olson_tz missing"):
        wh.land(f"{tmp_path}/in")
    raw = wh.raw_extracts()
    assert "olson_tz" in raw["sites"].columns and raw["operators"].count() == 2
    drift = spark.read.parquet(f"{tmp_path}/wh/dq/schema_drift")
    assert [tuple(r)[:3] for r in drift.collect()] == [("sites", "olson_tz", "missing")]


def test_table_jobs_replace_one_stored_copy(spark, data_dir, tmp_path):
    spark.conf.set("tillhouse.warehouse.dir", f"{tmp_path}/wh")
    try:
        for job in (queries.booking_takings, queries.payment_ledger):
            first, second = (_rows(job(spark, f"{data_dir}/sf0.001")) for _ in range(2))
            assert first == second
        assert sorted(os.listdir(tmp_path / "wh")) == ["core", "quarantine"]
        wh = Warehouse(spark, f"{tmp_path}/wh")
        taken = wh.table("mart_booking_takings")
        assert wh.table("mart_booking_takings", 2025).count() == taken.where("year(activity_date_local) = 2025").count() < taken.count()
    finally:
        spark.conf.unset("tillhouse.warehouse.dir")


def test_prepaid_balance_closes_at_zero(spark):
    """Made-up payments: 30 taken in January and 5 given back in February, for an activity in March."""
    paid = spark.sql("SELECT 'b' booking_key, 'v' venue_key, CAST(amount AS decimal(12,2)) amount, CAST(at AS timestamp_ntz) paid_at_local "
                     "FROM VALUES (30, '2025-01-09 10:00:00'), (-5, '2025-02-01 00:00:00'), (7, NULL) AS t(amount, at)")
    booked = spark.sql("SELECT 'b' booking_key, 'v' venue_key, DATE'2025-03-02' activity_date_local")
    rows = prepaid_balance_by_month(paid, booked).orderBy("month").collect()
    assert [(r.month, *map(int, r[2:])) for r in rows] == [
        ("2025-01", 0, 30, 0, 30), ("2025-02", 30, -5, 0, 25), ("2025-03", 25, 0, 25, 0)]
