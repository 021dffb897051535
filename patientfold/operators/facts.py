"""Build a cleaned fact log from extracts and update messages, and compute the scope of incremental updates.

Each fact populates the cleaned columns of its own extract; all other extracts' columns are null. Facts
loaded from the extracts have no `message_id`. Address and answer facts are append-only, whereas the latest
identity or life-cycle message for an id supersedes all other facts of that type for the id.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.operators import cleaning
from patientfold.operators.addresses import drop_repeated_open_periods
from patientfold.operators.consent import get_latest_answers_by
from patientfold.operators.consolidation import Consolidation
from patientfold.operators.identity import best_records, redirects
from patientfold.operators.skew import balanced_join, split_hot_keys
from patientfold.sources.extracts import (
    ADDRESSES,
    ANSWERS,
    LIFE_CYCLE,
    PATIENTS,
    Extracts,
)
from patientfold.sources.scratch import materialize

FACT_SCHEMA = (
    "extract_name string, source_id string, message_id bigint, sent_at timestamp_ntz, target_id string, "
    f"{cleaning.IDENTITY_SCHEMA}, {cleaning.ADDRESS_SCHEMA}, {cleaning.ANSWER_SCHEMA}"
)

_FACT_COLUMNS = {
    PATIENTS: cleaning.IDENTITY_COLUMNS,
    LIFE_CYCLE: ("target_id",),
    ADDRESSES: cleaning.ADDRESS_COLUMNS,
    ANSWERS: cleaning.ANSWER_COLUMNS,
}
_SUPERSEDING_EXTRACTS = (PATIENTS, LIFE_CYCLE)

# Deduplication is not worth a shuffle for ids with at most this many identity or address rows.
_SMALL_ROW_COUNT = 64

# Returns the stored rows for the ids in a DataFrame. The result may also include rows for other ids.
LookupFunction = Callable[[DataFrame], DataFrame]


def extracts_to_facts(extracts: Extracts) -> DataFrame:
    """Convert the four extracts to facts, dropping most rows that are outranked by another row with the same id.

    An outranked row can never be selected, regardless of later merges. Dropping it avoids reprocessing
    the duplicates of hot keys (catch-all ids), which appear in every batch. Identities and addresses of
    ids with few rows are neither deduplicated nor shuffled, since each consolidation deduplicates them anyway.
    """

    def deduplicate_hot_keys(
        df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        hot_rows, other_rows = split_hot_keys(df, "source_id", _SMALL_ROW_COUNT)
        return deduplicate(hot_rows).unionByName(other_rows)

    consolidation = Consolidation.of(
        {name: df.filter("trim(ipp) != ''") for name, df in extracts.items()}
    )
    cleaned = {
        PATIENTS: deduplicate_hot_keys(consolidation.identities, best_records),
        LIFE_CYCLE: consolidation.redirects,
        ADDRESSES: deduplicate_hot_keys(
            consolidation.addresses,
            partial(drop_repeated_open_periods, key="source_id"),
        ),
        ANSWERS: get_latest_answers_by(consolidation.answers, "source_id"),
    }
    tagged = (
        df.withColumn("extract_name", F.lit(name)) for name, df in cleaned.items()
    )
    facts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged
    )
    return facts.selectExpr(
        "*", "bigint(NULL) AS message_id", "CAST(NULL AS timestamp_ntz) AS sent_at"
    )


def messages_to_facts(updates: DataFrame) -> DataFrame:
    """Return one fact per message with a non-blank id and a known extract, with its arrival date as `day`."""
    cleaned_columns = {
        **cleaning.identity_columns(),
        **cleaning.life_cycle_columns(),
        **cleaning.address_columns(),
        **cleaning.answer_columns(),
    }
    valid = updates.filter(
        f"extract_name IN {tuple(_FACT_COLUMNS)} AND trim(ipp) != ''"
    ).dropDuplicates(["message_id"])
    return valid.select(
        "*", cleaning.source_id(), *cleaned_columns.values()
    ).selectExpr(
        "extract_name",
        "source_id",
        "message_id",
        "sent_at",
        "date(received_at) AS day",
        *(
            f"if(extract_name = '{name}', {column}, NULL) AS {column}"
            for name, columns in _FACT_COLUMNS.items()
            for column in columns
        ),
    )


def get_message_source_ids(updates: DataFrame) -> DataFrame:
    """Return the `source_id` of each message."""
    return updates.select(cleaning.source_id())


def filter_redirect_facts(facts: DataFrame) -> DataFrame:
    """Return the facts that have a redirect target."""
    return facts.filter("target_id IS NOT NULL")


def remove_superseded_redirects(links: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace or delete each id's redirects in `links` according to its latest life-cycle message, if any."""
    latest_targets = (
        messages_to_facts(updates.filter(F.col("extract_name") == LIFE_CYCLE))
        .groupBy("source_id")
        .agg(F.expr("max_by(target_id, struct(sent_at, message_id)) AS target_id"))
    )
    return links.join(latest_targets, "source_id", "anti").union(
        filter_redirect_facts(latest_targets)
    )


def consolidate(current_facts: DataFrame) -> Consolidation:
    """Build a `Consolidation` from `current_facts`, which must not contain superseded facts."""
    by_extract = {
        name: current_facts.filter(f"extract_name = '{name}'").selectExpr(
            "source_id", *columns
        )
        for name, columns in _FACT_COLUMNS.items()
    }
    return Consolidation(
        by_extract[PATIENTS],
        redirects(by_extract[LIFE_CYCLE]),
        by_extract[ADDRESSES],
        by_extract[ANSWERS],
    )


def compute_daily_scope(
    new_facts: DataFrame,
    lookup_facts: LookupFunction,
    lookup_inbound_links: LookupFunction,
) -> tuple[DataFrame, DataFrame]:
    """Return (scope, log): the ids required per `day` to apply that day's messages, and a log with their facts.

    An id is `affected` if the day's messages reference it or any id that has ever redirected to it; only
    those resources can change. The scope also includes ids that redirect to an affected id. Each scope
    row holds the id's latest identity and life-cycle message ids as of that day, which supersede its other
    facts of those types. The log is the union of the stored facts (with a null `day`) and `new_facts`.
    """

    def with_new_links(stored: DataFrame) -> DataFrame:
        return filter_redirect_facts(
            stored.select("source_id", "target_id").union(
                new_facts.select("source_id", "target_id")
            )
        )

    updated_ids = new_facts.select("day", "source_id").distinct()
    redirect_targets = balanced_join(
        with_new_links(lookup_facts(new_facts)), updated_ids, ["source_id"]
    ).select("day", "target_id")
    affected_ids = materialize(
        updated_ids.union(redirect_targets).distinct(), "affected-ids"
    )
    targets = affected_ids.toDF("day", "target_id")
    inbound_links = balanced_join(
        with_new_links(lookup_inbound_links(targets)), targets, ["target_id"]
    )
    required_ids = (
        affected_ids.selectExpr("*", "true AS affected")
        .union(inbound_links.selectExpr("day", "source_id", "false"))
        .groupBy("day", "source_id")
        .agg(F.expr("bool_or(affected) AS affected"))
    )
    required_ids = materialize(required_ids, "needed-ids")
    fact_log = lookup_facts(required_ids).unionByName(
        new_facts, allowMissingColumns=True
    )
    latest_message_template = "max(if(extract_name = '{0}', struct(sent_at, message_id), NULL)).message_id AS newest_{0}"
    latest_messages = (
        _get_facts_as_of_day(
            fact_log.filter(
                f"message_id IS NOT NULL AND extract_name IN {_SUPERSEDING_EXTRACTS}"
            ),
            required_ids,
        )
        .groupBy("day", "source_id")
        .agg(
            *(
                F.expr(latest_message_template.format(name))
                for name in _SUPERSEDING_EXTRACTS
            )
        )
    )
    return (
        materialize(
            required_ids.join(latest_messages, ["day", "source_id"], "left"), "scope"
        ),
        fact_log,
    )


def build_daily_patient_snapshots(fact_log: DataFrame, scope: DataFrame) -> DataFrame:
    """Return `Consolidation.patients` as of the end of each `day`, valid only for that day's affected ids.

    Ids are temporarily replaced with a composite (day, id) key so that a single run consolidates all days.
    """
    latest_message_sql = (
        "CASE extract_name "
        + " ".join(
            f"WHEN '{name}' THEN newest_{name}" for name in _SUPERSEDING_EXTRACTS
        )
        + " END"
    )
    current_facts = _get_facts_as_of_day(fact_log, scope).filter(
        f"message_id <=> coalesce({latest_message_sql}, message_id)"
    )
    composite_keys = {
        key: F.expr(f"if({key} IS NULL, NULL, struct(day, {key} AS id))")
        for key in ("source_id", "target_id")
    }
    return consolidate(
        materialize(current_facts.withColumns(composite_keys), "facts")
    ).patients.selectExpr(
        "master_id.day",
        "master_id.id AS master_id",
        "source_ids.id AS source_ids",
        "* EXCEPT (master_id, source_ids)",
    )


def _get_facts_as_of_day(fact_log: DataFrame, scope: DataFrame) -> DataFrame:
    """For each (day, source_id) in `scope`, return the id's facts that arrived on or before that day."""
    facts = fact_log.withColumnRenamed("day", "arrived_on")
    return balanced_join(facts, scope, ["source_id"]).filter(
        "arrived_on IS NULL OR arrived_on <= day"
    )
