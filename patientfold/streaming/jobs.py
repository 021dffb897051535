"""Streaming jobs that consume the update feed, write to an output directory and resume from their checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patientfold.functions.dates import is_invalid_date
from patientfold.operators import addresses, cleaning, consent
from patientfold.operators.consolidation import Consolidation
from patientfold.operators.identity import resolve_master_ids
from patientfold.operators.skew import balanced_join
from patientfold.plans.registry_store import RegistryStore
from patientfold.sources.batch_store import Batch, BatchStore, TableSpec
from patientfold.sources.extracts import (
    ADDRESSES,
    ANSWERS,
    DATE_COLUMNS,
    EXTRACT_COLUMNS,
    PATIENTS,
    SCHEMAS,
    UPDATES,
)
from patientfold.sources.scratch import materialize, temporary_scratch
from patientfold.streaming.feed import (
    materialize_micro_batch,
    start,
    start_batch_writer,
)

QUARANTINE = "quarantine"

_REDIRECTS_TABLE = TableSpec("source_id string, target_id string", by="source_id")


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query, its output store, and a function that reads the current result."""

    query: StreamingQuery
    store: BatchStore
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def land_updates(
    feed_df: DataFrame, output_dir: str, every: str | None = None
) -> RunningJob:
    """Append deduplicated messages to their extract tables, quarantining those with a missing id or unknown extract."""
    envelope_schema = (
        "message_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz"
    )
    tables = {
        name: TableSpec(f"{envelope_schema}, {SCHEMAS[name]}")
        for name in EXTRACT_COLUMNS
    }
    store = BatchStore(
        feed_df.sparkSession,
        output_dir,
        {**tables, QUARANTINE: TableSpec(SCHEMAS[UPDATES])},
    )
    destination_expr = f"if(extract_name IN {tuple(tables)} AND trim(ipp) != '', extract_name, '{QUARANTINE}')"

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        routed_df = materialize_micro_batch(
            batch_df.selectExpr("*", f"{destination_expr} AS destination"), store.spark
        )
        for table in store.tables:
            batch.write(table, routed_df.filter(f"destination = '{table}'"))

    def read_landed_messages(table: str) -> DataFrame:
        df = store.read(table).select("*", cleaning.source_id())
        return df.selectExpr(
            "message_id",
            f"'{table}' AS destination",
            "source_id",
            "date(received_at) received_on",
        )

    query = start_batch_writer(
        _deduplicate_messages(feed_df), store, write_batch, every
    )
    return RunningJob(
        query,
        store,
        lambda: reduce(DataFrame.union, map(read_landed_messages, store.tables)),
    )


def refresh_registry(
    feed_df: DataFrame, registry: RegistryStore, every: str | None = None
) -> RunningJob:
    """Merge each micro-batch into an initialised registry, which tracks the messages it has already applied."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(registry.spark):
            registry.merge_deliveries(materialize_micro_batch(batch_df, registry.spark))

    query = start(
        registry.spark,
        feed_df.writeStream.foreachBatch(merge_batch),
        registry.tables.path,
        every,
    )
    return RunningJob(query, registry.tables, registry.documents)


def upsert_patients(
    feed_df: DataFrame, output_dir: str, every: str | None = None
) -> RunningJob:
    """Upsert the latest cleaned identity record per id. Late messages are counted but never overwrite newer ones."""
    schema = f"source_id string, message_id bigint, {cleaning.IDENTITY_SCHEMA}, n_messages bigint"
    record_expr = f"struct(message_id, {', '.join(cleaning.IDENTITY_COLUMNS)})"
    latest_df = (
        cleaning.clean_identities(
            _deduplicate_messages(_filter_messages(feed_df, PATIENTS)),
            "message_id",
            "sent_at",
        )
        .groupBy("source_id")
        .agg(
            F.expr(f"max_by({record_expr}, struct(sent_at, message_id)) AS newest"),
            F.expr("count(*) AS n_messages"),
        )
        .select("source_id", "newest.*", "n_messages")
    )
    return _start_upsert_job(
        latest_df,
        output_dir,
        "identities",
        TableSpec(schema, keys=("source_id",)),
        every,
    )


def count_anomalies(
    feed_df: DataFrame, output_dir: str, every: str | None = None
) -> RunningJob:
    """Count missing ids, invalid dates and late arrivals per source and hourly `sent_at` window."""
    has_invalid_date = F.lit(False)
    for name, columns in DATE_COLUMNS.items():
        for column in columns:
            has_invalid_date |= F.expr(f"extract_name = '{name}'") & is_invalid_date(
                column
            )
    flags_df = feed_df.select(
        "message_id",
        "extract_name",
        F.window("sent_at", "1 hour")["start"].alias("hour_start"),
        F.expr("coalesce(trim(ipp), '') = '' AS missing_id"),
        has_invalid_date.alias("unreadable_date"),
        F.expr("received_at > sent_at + INTERVAL 1 HOUR AS late"),
    )
    count_exprs = (
        F.expr(f"count_if({flag}) AS n_{flag}")
        for flag in ("missing_id", "unreadable_date", "late")
    )
    counts_df = (
        _deduplicate_messages(flags_df)
        .groupBy("extract_name", "hour_start")
        .agg(F.expr("count(*) AS n_messages"), *count_exprs)
    )
    schema = (
        "extract_name string, hour_start timestamp_ntz, "
        "n_messages bigint, n_missing_id bigint, n_unreadable_date bigint, n_late bigint"
    )
    return _start_upsert_job(
        counts_df,
        output_dir,
        "counters",
        TableSpec(schema, keys=("extract_name", "hour_start")),
        every,
    )


def track_answers(
    feed_df: DataFrame,
    consolidation: Consolidation,
    output_dir: str,
    every: str | None = None,
) -> RunningJob:
    """Upsert the effective consent answer per master id, seeded with the answers and redirects of `consolidation`."""
    answers_spec = TableSpec(
        f"master_id string, {cleaning.ANSWER_SCHEMA}, n_messages bigint",
        ("master_id",),
        "master_id",
    )
    store = BatchStore(
        feed_df.sparkSession,
        output_dir,
        {"answers": answers_spec, "redirects": _REDIRECTS_TABLE},
    )
    _seed_store(
        store,
        answers=lambda: consolidation.latest_answers.selectExpr("*", "0L n_messages"),
        redirects=lambda: consolidation.redirects,
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize_micro_batch(batch_df, store.spark)
        incoming_df = materialize(
            resolve_master_ids(batch_df, store.around("redirects", batch_df)), "arrived"
        )
        existing_df = store.read("answers", matching=incoming_df)
        merged_df = (
            existing_df.unionByName(
                incoming_df.selectExpr("* EXCEPT (source_id)", "1L AS n_messages")
            )
            .groupBy("master_id")
            .agg(
                consent.latest_answer_agg().alias("answer"),
                F.expr("sum(n_messages) AS n_messages"),
            )
        )
        batch.write("answers", merged_df.select("*", "answer.*"))

    answers_df = cleaning.clean_answers(
        _deduplicate_messages(_filter_messages(feed_df, ANSWERS))
    )
    return RunningJob(
        start_batch_writer(answers_df, store, write_batch, every),
        store,
        lambda: store.read("answers"),
    )


def track_homes(
    feed_df: DataFrame,
    consolidation: Consolidation,
    output_dir: str,
    every: str | None = None,
) -> RunningJob:
    """Upsert home addresses, seeded from `consolidation`, and report a `moved` flag for each id with updates.

    The home address is the latest of all records, so the merge is idempotent and needs no deduplication state.
    """
    location_expr = f"array({', '.join(addresses.LOCATION_COLUMNS)})"
    schema = f"master_id string, {cleaning.ADDRESS_SCHEMA}, first_place array<string>, has_news boolean"
    tables = {
        "homes": TableSpec(schema, keys=("master_id",), by="master_id"),
        "redirects": _REDIRECTS_TABLE,
    }
    store = BatchStore(feed_df.sparkSession, output_dir, tables)
    seed_exprs = ("*", f"{location_expr} AS first_place", "false AS has_news")
    _seed_store(
        store,
        homes=lambda: consolidation.homes.selectExpr(*seed_exprs),
        redirects=lambda: consolidation.redirects,
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize_micro_batch(batch_df, store.spark)
        incoming_df = materialize(
            addresses.homes(batch_df, store.around("redirects", batch_df)), "arrived"
        )
        existing_df = store.read("homes", matching=incoming_df)
        merged_df = (
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy("master_id")
            .agg(
                F.min(addresses.newest_first()).alias("home"),
                F.expr("max(first_place) AS first_place"),
            )
        )
        batch.write("homes", merged_df.selectExpr("*", "home.*", "true AS has_news"))

    def read_updated_homes() -> DataFrame:
        moved_expr = f"first_place IS DISTINCT FROM {location_expr} AS moved"
        return (
            store.read("homes")
            .filter("has_news")
            .selectExpr("* EXCEPT (first_place, has_news)", moved_expr)
        )

    address_updates_df = cleaning.clean_addresses(_filter_messages(feed_df, ADDRESSES))
    return RunningJob(
        start_batch_writer(address_updates_df, store, write_batch, every),
        store,
        read_updated_homes,
    )


def flag_missing_answers(
    feed_df: DataFrame, output_dir: str, every: str | None = None
) -> RunningJob:
    """Track admissions with no valid research consent answer sent under the same id in the following 24 hours.

    A late-arriving answer clears the admissions it matches. Only the first and last answer times per id and day
    are stored, since checking the last answer on the admission day and the first on the next day is sufficient.
    Each admission therefore joins to at most two rows, even for a hot key that accounts for a third of the feed.
    """
    tables = {
        "unanswered": TableSpec(
            "message_id bigint, source_id string, sent_at timestamp_ntz",
            ("message_id",),
            "source_id",
        ),
        "answer_days": TableSpec(
            "source_id string, day date, earliest timestamp_ntz, latest timestamp_ntz",
            by="source_id",
        ),
    }
    store = BatchStore(feed_df.sparkSession, output_dir, tables)

    def aggregate_by_day(answers_df: DataFrame) -> DataFrame:
        bounds = (F.expr("min(earliest) AS earliest"), F.expr("max(latest) AS latest"))
        return answers_df.groupBy("source_id", "day").agg(*bounds)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize_micro_batch(batch_df, store.spark)
        ids_df = batch_df.select("source_id").distinct()
        answers_df = batch_df.filter("NOT is_admission").selectExpr(
            "source_id",
            "date(sent_at) AS day",
            "sent_at AS earliest",
            "sent_at AS latest",
        )
        answer_days_df = store.read("answer_days", matching=ids_df).union(
            batch.write("answer_days", aggregate_by_day(answers_df))
        )
        unanswered_df = balanced_join(
            store.around("unanswered", ids_df), ids_df, ["source_id"], "semi"
        )
        new_admissions_df = batch_df.filter("is_admission").selectExpr(
            "message_id", "source_id", "sent_at", "false AS listed"
        )
        candidates_df = unanswered_df.selectExpr("*", "true AS listed").unionByName(
            new_admissions_df
        )
        candidates_df = candidates_df.selectExpr(
            "*", "explode(array(date(sent_at), date(sent_at) + 1)) AS day"
        )
        status_df = (
            balanced_join(
                candidates_df,
                aggregate_by_day(answer_days_df),
                ["source_id", "day"],
                "left",
            )
            .groupBy("message_id", "source_id", "sent_at")
            .agg(
                F.expr(
                    "bool_or(latest >= sent_at AND earliest <= sent_at + INTERVAL 24 HOURS) IS TRUE AS answered"
                ),
                F.expr("bool_or(listed) AS listed"),
            )
        )
        batch.write(
            "unanswered", status_df.filter("answered = listed"), deleted_if="answered"
        )

    is_admission = F.expr(f"extract_name = '{PATIENTS}' AS is_admission")
    events_df = cleaning.clean_answers(
        _filter_messages(feed_df, PATIENTS, ANSWERS),
        "message_id",
        "sent_at",
        is_admission,
    )
    query = start_batch_writer(
        events_df.filter("is_admission OR opted_out IS NOT NULL"),
        store,
        write_batch,
        every,
    )
    return RunningJob(query, store, lambda: store.read("unanswered"))


def alert_on_deprecated_ids(
    feed_df: DataFrame,
    redirects_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> RunningJob:
    """Append an alert for each patient, address or consent message whose id redirects to another id.

    Alerts are rare, so they are deduplicated against the alerts table and the stream stays stateless.
    """
    schema = "message_id bigint, target_id string, source_id string, extract_name string, sent_at timestamp_ntz"
    tables = {
        "alerts": TableSpec(schema, by="source_id"),
        "redirects": _REDIRECTS_TABLE,
    }
    store = BatchStore(feed_df.sparkSession, output_dir, tables)
    _seed_store(store, redirects=lambda: redirects_df.filter("source_id != target_id"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize_micro_batch(batch_df, store.spark)
        alerts_df = balanced_join(
            batch_df, store.around("redirects", batch_df), ["source_id"]
        ).distinct()
        batch.write(
            "alerts",
            alerts_df.join(store.around("alerts", batch_df), "message_id", "anti"),
        )

    messages_df = _filter_messages(feed_df, PATIENTS, ADDRESSES, ANSWERS)
    messages_df = messages_df.select(
        "message_id", cleaning.source_id(), "extract_name", "sent_at"
    )
    return RunningJob(
        start_batch_writer(messages_df, store, write_batch, every),
        store,
        lambda: store.read("alerts"),
    )


def _filter_messages(feed_df: DataFrame, *extract_names: str) -> DataFrame:
    """Return messages that belong to the given extracts and have a non-blank id."""
    return feed_df.filter(F.col("extract_name").isin(*extract_names)).filter(
        "trim(ipp) != ''"
    )


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.dropDuplicates(["message_id"])


def _seed_store(store: BatchStore, **table_loaders: Callable[[], DataFrame]) -> None:
    """Write the initial state if the store has no committed batches."""
    if store.last_batch() < 0:
        with store.new_batch() as batch:
            for table, load_table in table_loaders.items():
                batch.write(table, load_table())


def _start_upsert_job(
    aggregate_df: DataFrame,
    output_dir: str,
    table: str,
    spec: TableSpec,
    every: str | None,
) -> RunningJob:
    """Upsert a streaming aggregate into a keyed table, writing only the groups changed by each micro-batch."""
    store = BatchStore(aggregate_df.sparkSession, output_dir, {table: spec})
    query = start_batch_writer(
        aggregate_df, store, lambda batch_df, batch: batch.write(table, batch_df), every
    )
    return RunningJob(query, store, lambda: store.read(table))
