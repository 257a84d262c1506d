"""The full rebuild: land, stage, conform, quarantine, check, gate and export.

Layers are folders under one warehouse root: raw/, staging/, core/, quarantine/, dq/ and
answers/. Every write replaces its table, so a rerun on the same input leaves the same
tables. Staged and core tables are written and read back before the checks run, which cuts
the lineage: each extract is staged once, and the 28 checks and the four answers read stored
tables. Bookings and takings are partitioned by local activity year, so that the answers of
a year read only that year. Answers are exported only after the gate passes, so a failed
build leaves earlier answer files alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import packed, unpacked
from tillhouse.operators import privacy, quality, reports
from tillhouse.operators.schema_contract import SchemaDriftError, breaking, schema_status
from tillhouse.plans.model import CLUSTERED, CORE_TABLES, STAGED_TABLES, Model
from tillhouse.settings import Settings
from tillhouse.sources import raw as rawsrc
from tillhouse.sources.extracts import RAW_TABLES, read_extract
from tillhouse.sources.sinks import export_csv, publish, publish_clustered, read_table, versions

# File names of the four exported answers.
ANSWER_FILES = ("q1_net_takings_usd", "q2_cancellations", "q3_busiest_hour", "q4_shared_customers")

LAYERS = {name: "staging" for name in STAGED_TABLES} | {
    name: ("quarantine" if name == "orphan_payments" else "core") for name in CORE_TABLES}

# What identifies a row of each staged table.
STAGED_KEYS = {
    "staged_operators": ["operator_key"], "staged_patrons": ["patron_key"],
    "staged_versions": ["reservation_key", "version_seq"], "staged_movements": ["movement_key"],
    "staged_sites": ["site_no"], "staged_profiles": ["site_no", "profile_no"], "staged_tickets": ["site_no", "ticket_no"],
    "staged_settlements": ["site_no", "settle_no"], "staged_rates": ["rate_date", "currency"],
}

# Facts stored in one folder per local activity year. Each task writes its rows of the few years
# as they are, without a further shuffle of the whole table.
YEARLY = ("fct_booking", "mart_booking_takings")


# The email and name columns of the extracts that hold people, and the tables built from them.
PERSONAL_FIELDS = {"patrons": ("contact_email", "given_name", "family_name"), "profiles": ("mail", "first", "surname")}
PERSONAL_TABLES = ("staged_patrons", "staged_profiles", "dim_customer", "dim_person")


class DataQualityError(RuntimeError):
    """An error-level data-quality check failed; the message lists the failed checks."""


@dataclass
class Warehouse:
    """One warehouse rooted at a folder."""

    spark: SparkSession
    root: str
    settings: Settings = Settings()

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    # Raw
    def land(self, source_folder: str, source_format: str = "parquet") -> DataFrame:
        """Write the nine extracts as raw text tables with lineage and return their row counts.

        ``source_format`` is parquet or csv (headed files, ``<extract>.csv``). An extract with a
        missing or retyped column is not loaded and keeps its earlier raw table; the others are,
        and then SchemaDriftError names the columns.
        """
        if source_format == "csv":
            extracts = {e: rawsrc.read_csv_extract(self.spark, f"{source_folder.rstrip('/')}/{e}.csv") for e in RAW_TABLES.values()}
        else:
            extracts = {e: read_extract(self.spark, source_folder, e) for e in RAW_TABLES.values()}
        broken = breaking(self.check_schemas(extracts))
        stopped = {extract for extract, _, _ in broken}
        for tbl, extract in RAW_TABLES.items():
            if extract not in stopped:
                publish(rawsrc.land(extracts[extract]), self.path("raw", tbl))
        if broken:
            raise SchemaDriftError("; ".join(f"{extract}.{column} {status}" for extract, column, status in broken))
        return self.raw_census()

    def check_schemas(self, extracts: dict[str, DataFrame]) -> DataFrame:
        """Each column's schema status; columns that are not as expected are also added to dq/schema_drift."""
        status = schema_status(self.spark, extracts)
        drift = status.where("status <> 'ok'")
        if not drift.isEmpty():
            drift.withColumn("seen_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(
                self.path("dq", "schema_drift"))
        return status

    def raw_census(self) -> DataFrame:
        """Rows per raw table."""
        parts = [read_table(self.spark, self.path("raw", tbl)).agg(F.count(F.lit(1)).alias("n"))
                 .select(F.lit(tbl).alias("tbl"), "n") for tbl in RAW_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def raw_extracts(self) -> dict[str, DataFrame]:
        """The landed raw tables, keyed by extract name, for staging."""
        return {extract: read_table(self.spark, self.path("raw", tbl)) for tbl, extract in RAW_TABLES.items()}

    # Core
    def table(self, name: str, year: int | None = None) -> DataFrame:
        """A stored staged or core table; of bookings and takings, optionally only one activity year."""
        df = read_table(self.spark, self.path(LAYERS[name], name))
        if name not in YEARLY:
            return df
        if year is not None:
            df = df.where(F.col("activity_year") == year)
        return df.drop("activity_year")

    def replace(self, model: Model, *names: str) -> Model:
        """Replace the named tables in the order given; return a model that reads them back.

        Each is built from the stored tables before it.
        """
        buckets = model.buckets(self.spark)
        for name in names:
            df, path = model.to_store(name, buckets), self.path(LAYERS[name], name)
            years = ["activity_year"] if name in YEARLY else None
            if years:
                df = df.withColumn("activity_year", F.year("activity_date_local"))
            if name in CLUSTERED:
                stored = publish_clustered(df, path, CLUSTERED[name], buckets, years).drop("activity_year")
            else:
                publish(df, path, years)
                stored = self.table(name)
            model = model.with_published({name: stored})
        return model

    def publish_core(self, model: Model) -> Model:
        """Replace the staged, core and quarantine tables; return a model that reads them back."""
        return self.replace(model, *STAGED_TABLES, *CORE_TABLES)

    def staged_census(self, model: Model) -> DataFrame:
        """Rows and distinct natural keys per staged table, named like the raw tables; a NULL is a key value."""
        parts = [getattr(model, name).agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
                 .select(F.lit(tbl).alias("tbl"), "n", "distinct_keys") for tbl, (name, keys) in zip(RAW_TABLES, STAGED_KEYS.items())]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def row_census(self, model: Model) -> DataFrame:
        """Rows per core table and the quarantine."""
        labels = {name: ("quarantine.orphan_payments" if name == "orphan_payments" else name) for name in CORE_TABLES}
        parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(labels[name]).alias("tbl"), "n")
                 for name, df in model.core_tables().items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def named_takings(self, model: Model) -> DataFrame:
        """Takings of each booking with its product and its customer's name."""
        names = model.dim_customer.select("customer_key", "first_name", "last_name")
        takings = model.takings_with("product", "person_key", "customer_key").select(
            packed("booking_key").alias("_booking"), packed("person_key").alias("_person"), "customer_key", "activity_date_local", "product",
            "net_takings", "net_takings_usd")
        return takings.join(names, "customer_key", "left").select(
            unpacked("_booking").alias("booking_key"), "activity_date_local", "product", unpacked("_person").alias("person_key"),
            "first_name", "last_name", "net_takings", "net_takings_usd")

    # Personal data
    def erase(self, requests: DataFrame) -> DataFrame:
        """Erases the requested people from the raw, staged and core tables; returns what happened to each customer record.

        The tables of customers are replaced by copies without these people's emails and names.
        Their earlier versions still hold them, as whoever runs the storage has to know: their
        folders are published as the table dq/superseded_copies, to be deleted there.
        """
        before = Model(self.raw_extracts(), self.settings).dim_customer
        outcome = privacy.apply_erasure(before, requests)
        publish(outcome, self.path("dq", "erasure_outcome"))
        publish(privacy.erasure_log(before, requests), self.path("dq", "erasure_log"))
        for extract, (email, *names) in PERSONAL_FIELDS.items():
            path = self.path("raw", next(tbl for tbl, name in RAW_TABLES.items() if name == extract))
            publish(privacy.without_requested(read_table(self.spark, path), requests, email, (email, *names)), path)
        self.replace(Model(self.raw_extracts(), self.settings), *PERSONAL_TABLES)
        paths = [self.path("raw", tbl) for tbl, name in RAW_TABLES.items() if name in PERSONAL_FIELDS] + [self.path(LAYERS[t], t) for t in PERSONAL_TABLES]
        old = [(f"{path}/{version}",) for path in paths for version in versions(self.spark, path)[:-1]]
        publish(self.spark.createDataFrame(old, "folder string").coalesce(1), self.path("dq", "superseded_copies"))
        return read_table(self.spark, self.path("dq", "erasure_outcome"))

    # Checks
    def write_report(self, model: Model) -> DataFrame:
        """Run the checks, replace the dq results table and return the report read back."""
        report = quality.quality_report(quality.all_checks(model, self.settings.stale_days))
        publish(report.coalesce(1), self.path("dq", "results"))
        return quality.quality_report(read_table(self.spark, self.path("dq", "results")))

    @staticmethod
    def gate(report: DataFrame) -> str:
        """Raise DataQualityError naming the failed error-level checks, else return the pass message."""
        names = sorted(r["check_name"] for r in quality.failing_errors(report).select("check_name").collect())
        if names:
            raise DataQualityError(quality.FAIL_PREFIX + "; ".join(names))
        return quality.PASS_MESSAGE

    # Answers
    def answers(self, model: Model, year: int | None = None) -> dict[str, DataFrame]:
        """The four business answers over a model."""
        y = self.settings.year if year is None else year
        scope = reports.reporting_scope(model.fct_booking, model.dim_venue, y)
        return {
            "q1_net_takings_usd": reports.takings_matrix(reports.monthly_takings(model.mart_booking_takings, y)),
            "q2_cancellations": reports.cancellation_by_lead_time(scope),
            "q3_busiest_hour": reports.busiest_start_hour(scope),
            "q4_shared_customers": reports.shared_customers(scope, y),
        }

    def export_answers(self, model: Model, year: int | None = None) -> DataFrame:
        """Write each answer as one headed CSV and return its data row count; the core tables must be stored."""
        y = self.settings.year if year is None else year
        model = model.with_published({name: self.table(name, y) for name in YEARLY})
        rows = []
        for name, df in self.answers(model, year).items():
            path = self.path("answers", name)
            export_csv(df, path)
            n = self.spark.read.option("header", True).csv(path).count()
            rows.append((name, n))
        return self.spark.createDataFrame(rows, "answer string, rows bigint")

    # Everything
    def rebuild(self, source_folder: str, year: int | None = None, source_format: str = "parquet") -> DataFrame:
        """Land, stage and conform, publish, check, gate, then export; returns the quality report.

        Raises DataQualityError, before any answer is written, when an error-level check fails.
        """
        self.land(source_folder, source_format)
        staged = Model(self.raw_extracts(), self.settings)
        published = self.publish_core(staged)
        report = self.write_report(published)
        self.gate(report)
        self.export_answers(published, year)
        return report
