"""A persistent registry, updated incrementally by rebuilding only the patients affected by new messages."""

from collections.abc import Sequence
from dataclasses import astuple, replace
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientfold.functions import fhir
from patientfold.operators import facts, resources, versions
from patientfold.operators.registry_reports import diff_snapshots
from patientfold.settings import RegistrySettings
from patientfold.sources.batch_store import Batch, BatchStore, TableSpec
from patientfold.sources.extracts import Extracts
from patientfold.sources.literals import create_small_dataframe
from patientfold.sources.scratch import run_concurrently, materialize, temporary_scratch
from patientfold.sources.session import unless_set

FACTS = "facts"
LINKS = "links"
RESOURCES = "registry"
VERSIONS = "versions"
SETTINGS = "settings"

# `LINKS` is a secondary index of the redirect facts, for lookups by target id. In `RESOURCES`,
# `day` is the date a resource last changed and `digest` is its content hash (null for a delete).
_TABLES = {
    FACTS: TableSpec(facts.FACT_SCHEMA, by="source_id"),
    LINKS: TableSpec("source_id string, target_id string", by="target_id"),
    RESOURCES: TableSpec(
        f"{fhir.PATIENT_SCHEMA}, valid_until date, day date, digest bigint",
        keys=("id",),
        by="id",
    ),
    VERSIONS: TableSpec(versions.VERSION_SCHEMA, keys=("id", "version"), by="id"),
    SETTINGS: TableSpec("run_date date, identifier_system string, opt_out_url string"),
}

# Number of daily deliveries processed together when catching up on a backlog.
_DELIVERIES_PER_CHUNK = 10

# Spark sizes tasks by compressed bytes. Patient data expands more than tenfold during sorting and nesting, so
# the default partition sizes would cause spills.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


class RegistryStore:
    """Store for ingested facts, the typed registry built from them and, optionally, its version history.

    After each batch, the registry matches a full rebuild from the facts using the stored `settings`.
    The URIs are immutable, and the run date only advances, up to that of `target_settings`. The facts also
    track which messages have been applied, so every method is idempotent and safe to restart.
    """

    def __init__(
        self, spark: SparkSession, path: str, target_settings: RegistrySettings
    ):
        self.spark, self.wanted = spark, target_settings
        self.tables = BatchStore(spark, path, _TABLES)

    def initialize(self, extracts: Extracts, keep_versions: bool = False) -> None:
        """Build the registry from the four extracts, unless the store is already initialized.

        Enabling `keep_versions` backfills the version history and maintains it in every later batch.
        """
        if self.tables.last_batch() < 0:
            with unless_set(
                self.spark, _SMALL_PARTITION_CONF
            ), self.tables.new_batch() as batch:
                stored_facts = batch.write(
                    FACTS, facts.extracts_to_facts(extracts), bulk=True
                )
                consolidation = replace(facts.consolidate(stored_facts), reduced=True)
                patients = consolidation.patients.withColumn(
                    "day", F.expr("date(NULL)")
                )
                registry = _build_resources(patients, self.wanted)
                settings_df = self._wanted_row()
                _write_batch_tables(
                    batch,
                    {
                        RESOURCES: registry,
                        LINKS: facts.filter_redirect_facts(stored_facts),
                        SETTINGS: settings_df,
                    },
                    bulk=True,
                )
        if keep_versions and not self.tables.holds(VERSIONS):
            change_log = self.tables.written_after(RESOURCES, -1).withColumnRenamed(
                "_batch", "step"
            )
            build_history = (
                versions.from_changes
                if self.tables.last_batch()
                else versions.from_first_state
            )
            with self.tables.new_batch() as batch:
                batch.write(
                    VERSIONS,
                    build_history(
                        change_log.select("id", "day", "step", _document_column())
                    ),
                    bulk=True,
                )

    def settings(self) -> RegistrySettings:
        """Return the stored settings, or raise `ValueError` if their URIs differ from the target settings."""
        stored_settings = RegistrySettings(
            *self.tables.read(SETTINGS).orderBy(F.desc("run_date")).first()
        )
        if replace(stored_settings, run_date=self.wanted.run_date) != self.wanted:
            raise ValueError(
                f"The registry in {self.tables.path} was built with other URIs: {stored_settings}"
            )
        return stored_settings

    def merge_deliveries(self, updates: DataFrame) -> list[date]:
        """Apply pending messages as one batch per arrival date, oldest first, and return those dates.

        If the target run date is later than the stored one, the whole registry is then advanced to it.
        """
        settings = self.settings()
        with unless_set(self.spark, _SMALL_PARTITION_CONF), temporary_scratch(
            self.spark
        ):
            pending, days = self._pending(updates)
            for chunk_days in batched(days, _DELIVERIES_PER_CHUNK):
                deliveries = pending.filter(F.col("day").isin(*chunk_days))
                changes = self._changed_by(deliveries, settings)
                self._commit(
                    chunk_days,
                    {
                        RESOURCES: changes,
                        FACTS: deliveries,
                        LINKS: facts.filter_redirect_facts(deliveries),
                    },
                )
            if settings.run_date < self.wanted.run_date:
                self.refresh_active_flags()
        return days

    def refresh_active_flags(self) -> DataFrame:
        """Advance to the target run date, rewriting and returning only the newly expired resources."""
        stored_date = self.settings().run_date
        target_date = self.wanted.run_date
        last_batch = self.tables.last_batch()
        if stored_date < target_date:
            valid_until = F.col("valid_until")
            expired = self.tables.read(RESOURCES).filter(
                (valid_until >= stored_date) & (valid_until < target_date)
            )
            table_dfs = {
                RESOURCES: _with_digest(expired.withColumn("active", F.lit(False))),
                SETTINGS: self._wanted_row(),
            }
            self._commit(
                [target_date],
                {
                    table: df.withColumn("day", F.lit(target_date))
                    for table, df in table_dfs.items()
                },
            )
        return self.tables.written_after(RESOURCES, last_batch).select(
            "id", "valid_until", _document_column()
        )

    def registry(self, as_of: int | None = None) -> DataFrame:
        """Return the typed, nested Patient table for API queries, as of the given batch (default: latest)."""
        return self.tables.read(RESOURCES, as_of).select(*fhir.PATIENT_FIELDS)

    def documents(self, as_of: int | None = None) -> DataFrame:
        """Return (id, patient_fhir) for every patient, as of the given batch (default: latest)."""
        return _to_documents(self.tables.read(RESOURCES, as_of))

    def changes(self, since: int, as_of: int | None = None) -> DataFrame:
        """Return the change set between two batches, comparing only the ids written in between."""
        written = self.tables.written_after(RESOURCES, since, as_of)
        return diff_snapshots(
            *(
                _to_documents(self.tables.read(RESOURCES, batch, written))
                for batch in (since, as_of)
            )
        )

    def changes_with(self, updates: DataFrame, since: int) -> DataFrame:
        """Preview the change set from batch `since` with all `updates` applied, without modifying the store."""
        settings = self.settings()
        with unless_set(self.spark, _SMALL_PARTITION_CONF):
            pending, days = self._pending(updates)
            if not days:
                return self.changes(since)
            pending_docs = _to_documents(
                self._changed_by(pending.withColumn("day", F.lit(days[-1])), settings)
            )
        written_ids = self.tables.written_after(RESOURCES, since).select("id")
        baseline_docs = _to_documents(
            self.tables.read(
                RESOURCES, since, written_ids.union(pending_docs.select("id"))
            )
        )
        committed_docs = _to_documents(
            self.tables.read(RESOURCES, matching=written_ids)
        ).join(pending_docs, "id", "anti")
        return diff_snapshots(baseline_docs, committed_docs.union(pending_docs))

    def versions(self) -> DataFrame:
        """Return all resource versions. `valid_from` is null for the initial state, `valid_to` for the current one."""
        return self.tables.read(VERSIONS)

    def _wanted_row(self) -> DataFrame:
        return create_small_dataframe(
            self.spark, [astuple(self.wanted)], _TABLES[SETTINGS].schema
        )

    def _pending(self, updates: DataFrame) -> tuple[DataFrame, list[date]]:
        """Return the messages not yet stored as facts for their ids, and their sorted, distinct arrival dates."""
        applied = self.tables.around(
            FACTS, facts.get_message_source_ids(updates)
        ).filter("message_id IS NOT NULL")
        new_facts = facts.messages_to_facts(updates).join(
            applied.select("message_id"), "message_id", "anti"
        )
        pending = _stage_by_day(new_facts, "pending")
        return pending, sorted(
            day for (day,) in pending.select("day").distinct().collect()
        )

    def _changed_by(
        self, deliveries: DataFrame, settings: RegistrySettings
    ) -> DataFrame:
        """Return the day-over-day resource changes. Only the digests of stored resources are read."""
        scope, fact_log = facts.compute_daily_scope(
            deliveries,
            partial(self.tables.around, FACTS),
            partial(self.tables.around, LINKS),
        )
        affected = scope.filter("affected").selectExpr("day", "source_id AS id")
        rebuilt = affected.join(
            _build_resources(
                facts.build_daily_patient_snapshots(fact_log, scope), settings
            ),
            ["day", "id"],
            "left",
        )
        stored_digests = self.tables.read(RESOURCES, matching=affected).select(
            "id", "digest"
        )
        changes = (
            rebuilt.unionByName(stored_digests, allowMissingColumns=True)
            .withColumn(
                "previous",
                F.lag("digest").over(Window.partitionBy("id").orderBy("day")),
            )
            .filter("day IS NOT NULL AND digest IS DISTINCT FROM previous")
        )
        return _stage_by_day(changes, "changes")

    def _commit(self, days: Sequence[date], table_dfs: dict[str, DataFrame]) -> None:
        """Commit one batch per day with that day's rows for each table, plus resource versions if enabled."""
        if self.tables.holds(VERSIONS):
            changes = table_dfs[RESOURCES].select("id", "day", _document_column())
            transitions = versions.build_version_transitions(
                self.tables.read(VERSIONS, matching=changes), changes
            )
            table_dfs = {**table_dfs, VERSIONS: _stage_by_day(transitions, "versions")}
        for day in days:
            with self.tables.new_batch() as batch:
                _write_batch_tables(
                    batch,
                    {
                        table: df.filter(F.col("day") == day)
                        for table, df in table_dfs.items()
                    },
                )


def _write_batch_tables(
    batch: Batch, table_dfs: dict[str, DataFrame], bulk: bool = False
) -> None:
    delete_conditions = {RESOURCES: "digest IS NULL"}
    write = partial(batch.write, bulk=bulk)
    run_concurrently(
        {
            table: partial(
                write, table, table_dfs[table], delete_conditions.get(table, "false")
            )
            for table in table_dfs
        }
    )


def _build_resources(patients: DataFrame, settings: RegistrySettings) -> DataFrame:
    return _with_digest(
        patients.select(*resources.resource_columns(settings), "valid_until", "day")
    )


def _with_digest(registry: DataFrame) -> DataFrame:
    return registry.withColumn(
        "digest", F.xxhash64(fhir.serialize_resource(F.struct(*fhir.PATIENT_FIELDS)))
    )


def _document_column() -> Column:
    return F.when(
        F.isnotnull("digest"), fhir.serialize_resource(F.struct(*fhir.PATIENT_FIELDS))
    ).alias("patient_fhir")


def _to_documents(registry: DataFrame) -> DataFrame:
    return registry.select("id", _document_column())


def _stage_by_day(df: DataFrame, label: str) -> DataFrame:
    """Materialize a scratch table sorted by day within partitions, so single-day reads can skip other days."""
    return materialize(df.sortWithinPartitions("day"), label)
