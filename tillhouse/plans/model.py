"""The warehouse model: staged and core tables as lazy DataFrames over the extracts.

A Model is built from the nine extracts. Each table is a cached property, so one Model
builds each plan once and every consumer reuses the same DataFrame; Spark then shares scans
and exchanges inside one query. Tables that were published (written and read back) can be
supplied as overrides, which cuts the lineage: checks and answers then read stored tables
instead of recomputing the model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import bookings, dimensions, ledger, rates, staging
from tillhouse.settings import Settings
from tillhouse.sources.extracts import read_extracts

# Staged tables: the extracts typed, tidied and free of exact repeats.
STAGED_TABLES = ("staged_operators", "staged_sites", "staged_patrons", "staged_profiles", "staged_versions",
                 "staged_movements", "staged_tickets", "staged_settlements", "staged_rates")

# Core tables in dependency order: each is built only from extracts and the tables before it.
CORE_TABLES = ("dim_venue", "dim_customer", "dim_person", "dim_fx_daily", "fct_booking_version", "fct_booking",
               "fct_payment", "orphan_payments", "mart_booking_takings")

# Tables kept in buckets of a key, by which they are joined, grouped and checked.
CLUSTERED = {"staged_versions": "booking_key", "staged_movements": "booking_key", "staged_tickets": "booking_key",
             "staged_settlements": "booking_key", "dim_customer": "customer_key", "fct_booking_version": "booking_key",
             "fct_booking": "booking_key", "fct_payment": "booking_key", "mart_booking_takings": "booking_key"}
ROWS_IN_BUCKET = 50_000


class Model:
    """Staged and core tables of one build."""

    def __init__(self, extracts: dict[str, DataFrame], settings: Settings | None = None,
                 published: dict[str, DataFrame] | None = None):
        self.extracts = extracts
        self.settings = settings or Settings()
        self.published = dict(published or {})

    def with_published(self, published: dict[str, DataFrame]) -> "Model":
        """The same model with some tables read from storage."""
        return Model(self.extracts, self.settings, {**self.published, **published})

    def to_store(self, name: str, buckets: int) -> DataFrame:
        """A table for storing in buckets of its key: its rows come together by the key before they are widened.

        Staged bookings and payments get their booking's key for that.
        """
        s = self.settings
        if name in STAGED_TABLES and name in CLUSTERED:
            return getattr(Model(staging.by_booking(self.extracts, buckets, s.versioned_platform, s.snapshot_platform), s, self.published), name)
        return self._customers(buckets) if name == "dim_customer" else getattr(self, name)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, settings: Settings | None = None) -> "Model":
        """A model over the Parquet extracts of a folder."""
        return cls(read_extracts(spark, folder), settings)

    def _table(self, name: str, build) -> DataFrame:
        return self.published[name] if name in self.published else build()

    # Staging
    @cached_property
    def staged_operators(self) -> DataFrame:
        return self._table("staged_operators", lambda: staging.stage_operators(self.extracts["operators"]))

    @cached_property
    def staged_sites(self) -> DataFrame:
        return self._table("staged_sites", lambda: staging.stage_sites(
            self.extracts["sites"], self.settings.snapshot_vertical))

    @cached_property
    def staged_patrons(self) -> DataFrame:
        return self._table("staged_patrons", lambda: staging.stage_patrons(
            self.extracts["patrons"], self.settings.placeholder_emails))

    @cached_property
    def staged_profiles(self) -> DataFrame:
        return self._table("staged_profiles", lambda: staging.stage_profiles(
            self.extracts["profiles"], self.extracts["sites"], self.settings.placeholder_emails))

    @cached_property
    def staged_versions(self) -> DataFrame:
        return self._table("staged_versions", lambda: staging.stage_versions(
            self.extracts["reservation_versions"], self.extracts["operators"]))

    @cached_property
    def staged_movements(self) -> DataFrame:
        return self._table("staged_movements", lambda: staging.stage_movements(self.extracts["money_movements"]))

    @cached_property
    def staged_tickets(self) -> DataFrame:
        return self._table("staged_tickets", lambda: staging.stage_tickets(
            self.extracts["tickets"], self.extracts["sites"]))

    @cached_property
    def staged_settlements(self) -> DataFrame:
        return self._table("staged_settlements", lambda: staging.stage_settlements(
            self.extracts["settlements"], self.extracts["sites"]))

    @cached_property
    def staged_rates(self) -> DataFrame:
        return self._table("staged_rates", lambda: staging.stage_rates(
            self.extracts["rates_daily"], self.settings.quote_currency))

    # Core
    @cached_property
    def dim_venue(self) -> DataFrame:
        s = self.settings
        return self._table("dim_venue", lambda: dimensions.conform_venues(
            self.staged_operators, self.staged_sites, s.versioned_platform, s.snapshot_platform))

    def _customers(self, buckets: int | None = None) -> DataFrame:
        s = self.settings
        return self._table("dim_customer", lambda: dimensions.resolve_identity(dimensions.conform_customers(
            self.staged_patrons, self.staged_profiles, s.versioned_platform, s.snapshot_platform, buckets)))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._customers()

    @cached_property
    def dim_person(self) -> DataFrame:
        return self._table("dim_person", lambda: dimensions.summarise_people(self.dim_customer))

    @cached_property
    def dim_fx_daily(self) -> DataFrame:
        return self._table("dim_fx_daily", lambda: rates.daily_rates(self.staged_rates, self.settings.quote_currency))

    @cached_property
    def real_versions(self) -> DataFrame:
        return bookings.real_versions(self.staged_versions, self.settings.versioned_platform)

    @cached_property
    def inferred_versions(self) -> DataFrame:
        return bookings.infer_ticket_versions(self.staged_tickets, self.settings.snapshot_platform)

    @cached_property
    def fct_booking_version(self) -> DataFrame:
        s = self.settings
        return self._table("fct_booking_version", lambda: bookings.build_history(
            bookings.real_versions(self.staged_versions, s.versioned_platform, together=True).unionByName(
                bookings.infer_ticket_versions(self.staged_tickets, s.snapshot_platform, together=True))))

    def _source_bookings(self) -> tuple[DataFrame, DataFrame]:
        s = self.settings
        return (bookings.latest_reservation_state(self.staged_versions, s.versioned_platform),
                bookings.ticket_bookings(self.staged_tickets, s.snapshot_platform))

    @cached_property
    def unmatched_bookings(self) -> DataFrame:
        """fct_booking without person_key, so that money and time questions never read the customers."""
        s = self.settings
        return self._table("fct_booking", lambda: bookings.conform_bookings(
            *self._source_bookings(), s.versioned_platform, s.snapshot_platform))

    @cached_property
    def fct_booking(self) -> DataFrame:
        s = self.settings
        return self._table("fct_booking", lambda: bookings.matched_bookings(
            *self._source_bookings(), self.dim_customer, s.versioned_platform, s.snapshot_platform))

    @cached_property
    def all_payments(self) -> DataFrame:
        s = self.settings
        return ledger.conform_payments(self.staged_movements, self.staged_settlements, s.versioned_platform,
                                       s.snapshot_platform)

    @cached_property
    def fct_payment(self) -> DataFrame:
        return self._table("fct_payment", lambda: ledger.place_payments(
            self.all_payments, self.unmatched_bookings, self.dim_venue))

    @cached_property
    def orphan_payments(self) -> DataFrame:
        return self._table("orphan_payments", lambda: ledger.quarantine_orphans(self.all_payments, self.unmatched_bookings))

    @cached_property
    def net_by_booking(self) -> DataFrame:
        return ledger.net_by_booking(self.fct_payment)

    @cached_property
    def mart_booking_takings(self) -> DataFrame:
        return self._table("mart_booking_takings", lambda: ledger.booking_takings(
            self.unmatched_bookings, self.dim_venue, self.net_by_booking, self.dim_fx_daily))

    def takings_with(self, *carried: str) -> DataFrame:
        """The takings mart with further columns of the booking that each row stands for."""
        return ledger.booking_takings(self.fct_booking, self.dim_venue, self.net_by_booking, self.dim_fx_daily, carried)

    def buckets(self, spark: SparkSession) -> int:
        """In how many buckets to keep this model's tables.

        As many as a shuffle has partitions, so that the two meet without a further shuffle, but few for few rows.
        """
        rows = sum(self.extracts[n].count() for n in ("reservation_versions", "tickets") if n in self.extracts)
        return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + rows // ROWS_IN_BUCKET)

    def core_tables(self) -> dict[str, DataFrame]:
        """Every core table and the quarantine, by table name."""
        return {name: getattr(self, name) for name in CORE_TABLES}
