"""How many rows the jobs shuffle and write. All people and towns are made up for the tests."""

from hashlib import shake_128
from unittest.mock import patch

import pytest

from patientfold.catalog import JOBS
from patientfold.operators.facts import extracts_to_facts
from patientfold.operators.registry_reports import build_audit_view
from patientfold.operators.skew import (
    BROADCAST_KEYS_SETTING,
    prefilter_by_keys,
    sparse_join,
)
from patientfold.plans.common import PINNED_SETTINGS, build_consolidation, open_registry
from patientfold.sources import batch_store
from patientfold.sources.extracts import UPDATES, read_extract_tables, read_table
from tests.support import (
    address,
    answer,
    to_multiset,
    message,
    patient,
    redirect,
    spark_activity,
    run_reference_sql,
    write_tables,
)

N = 1000
IDS = [str(number) for number in range(N)]


def count_full_shuffles(activity):
    return sum(
        n_rows >= N * 0.9 for n_rows in activity.per_stage("shuffleWriteRecords")
    )


def encode_as_letters(key):
    return "".join(chr(ord("A") + int(digit)) * 3 for digit in key.zfill(3))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        patients=list(map(patient, IDS)),
        adresses=list(map(address, IDS)),
        identifiants_ipp=[redirect("998", "999")],
        extract_updates=[
            message(int(key), "opposition_recherche", answer(key, "O"), "2024-01-01")
            for key in IDS[:50]
        ],
    )


def test_initial_versions_are_written_without_full_shuffle(spark, data_dir, tmp_path):
    open_registry(spark, data_dir, tmp_path, PINNED_SETTINGS)
    with spark_activity(spark) as activity:
        registry = open_registry(
            spark, data_dir, tmp_path, PINNED_SETTINGS, keep_versions=True
        )
    assert count_full_shuffles(activity) == 0
    assert (
        registry.versions().filter("version = 1 AND valid_to IS NULL").count() == N - 1
    )


def test_master_id_resolution_shuffles_only_redirected_rows(cluster_like, data_dir):
    with spark_activity(cluster_like) as activity:
        rows = build_consolidation(cluster_like, data_dir).resolved_addresses.collect()
    assert count_full_shuffles(activity) == 0
    assert sorted(row.master_id for row in rows) == sorted([*IDS[:-2], "999", "999"])


@pytest.fixture
def registry(spark, cluster_like, data_dir, tmp_path):
    open_registry(spark, data_dir, tmp_path, PINNED_SETTINGS)
    return open_registry(cluster_like, data_dir, tmp_path, PINNED_SETTINGS)


def test_change_set_shuffles_only_changed_patients(registry, data_dir):
    with spark_activity(registry.spark) as activity:
        assert (
            len(
                registry.changes_with(
                    read_table(registry.spark, data_dir, UPDATES), since=0
                ).collect()
            )
            == 50
        )
    assert count_full_shuffles(activity) == 0


def test_micro_batch_shuffles_only_affected_patients(registry, data_dir, tmp_path):
    with spark_activity(registry.spark) as activity:
        documents_df = JOBS["stream_registry_refresh"](
            registry.spark, data_dir, tmp_path
        )
    assert count_full_shuffles(activity) == 0
    assert documents_df.filter("patient_fhir LIKE '%valueBoolean%'").count() == 50


def test_audit_view_reuses_address_timeline_ranks(spark, awkward_dir):
    consolidation = build_consolidation(spark, awkward_dir)
    ranked_df = JOBS["address_timeline"](spark, awkward_dir).select(
        "master_id", "address_rank", "city"
    )
    audit_df = build_audit_view(
        consolidation.masters, ranked_df, consolidation.latest_answers
    )
    assert to_multiset(audit_df) == to_multiset(
        run_reference_sql(awkward_dir, "patient_audit_view")
    )


def test_merge_and_read_avoid_shuffling_unchanged_patients(registry, data_dir):
    with spark_activity(registry.spark) as activity:
        registry.merge_deliveries(read_table(registry.spark, data_dir, UPDATES))
        assert len(registry.documents().collect()) == N - 1
    assert count_full_shuffles(activity) == 0


def test_city_suggestions_filter_by_edit_distance_in_join_condition(spark, tmp_path):
    cities = [
        {"code_postal": "10000", "ville": f"Saint-{encode_as_letters(key)}"}
        for key in IDS
    ]
    addresses = [
        address("1", ville="Saint-Aaabbbccx"),
        address("2", ville="Saint-Xxxyyyzzz"),
    ]
    data_dir = write_tables(tmp_path, adresses=addresses, postal_directory=cities)
    with spark_activity(spark) as activity:
        rows = JOBS["city_spelling_suggestions"](spark, data_dir).collect()
    assert to_multiset(row[1:] for row in rows) == to_multiset(
        [("Saint-AAABBBCCC", 1, 1), (None, None, 1)]
    )
    assert any(
        "Join" in line and "levenshtein" in line
        for line in activity.plans[-1].splitlines()
    )


def test_provenance_classifies_addresses_once(cluster_like, data_dir):
    with spark_activity(cluster_like) as activity:
        rows = JOBS["patient_provenance"](cluster_like, data_dir).collect()
    assert to_multiset(row for row in rows if row.n_rows > 1) == to_multiset(
        [("999", "address", 1, ["998", "999"], 2, False)]
    )
    assert sum("is_history" in plan for plan in activity.plans) == 1


def test_extracts_to_facts_shuffles_only_hot_key_rows(spark, tmp_path):
    payloads = {key: shake_128(key.encode()).hexdigest(250) for key in IDS}
    patients = [patient(key, payload) for key, payload in payloads.items()] + [
        patient("crowded")
    ] * 100
    addresses = [address(key, payload) for key, payload in payloads.items()] + [
        address("crowded")
    ] * 100
    extracts = read_extract_tables(
        spark, write_tables(tmp_path, patients=patients, adresses=addresses)
    )
    with spark_activity(spark) as activity:
        rows = extracts_to_facts(extracts).collect()
    assert sorted(row.source_id for row in rows) == sorted([*IDS, "crowded"] * 2)
    assert (
        sum(activity.per_stage("shuffleWriteBytes"))
        < sum(map(len, payloads.values())) / 4
    )


def test_prefilter_avoids_full_shuffle_when_keys_exceed_filter_capacity(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_KEYS_SETTING, "40")
    stored_df, keys_df = (
        session.range(n_ids).selectExpr("string(id) AS id") for n_ids in (N, 100)
    )
    candidate_ids = {
        row.id for row in prefilter_by_keys(stored_df, keys_df, ["id"]).collect()
    }
    assert set(IDS[:100]) < candidate_ids and len(candidate_ids) < N / 3
    with spark_activity(session) as activity:
        unmatched_rows = sparse_join(
            stored_df, keys_df, ["id"], "anti", balanced=False
        ).collect()
    assert sorted(row.id for row in unmatched_rows) == sorted(IDS[100:])
    assert count_full_shuffles(activity) == 0


def test_registry_build_and_merge_use_small_partitions_unless_session_overrides(
    spark, data_dir, tmp_path
):
    session = spark.newSession()
    original_touch = batch_store.touch
    partition_sizes = []
    settings = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    session.conf.set(settings[0], "1g")

    def record_sizes_and_touch(*args):
        partition_sizes.append([session.conf.get(setting) for setting in settings])
        original_touch(*args)

    with patch.object(batch_store, "touch", record_sizes_and_touch):
        JOBS["registry_incremental_merge"](session, data_dir, tmp_path)
    assert partition_sizes == [["1g", "8m"]] * 2
    assert [session.conf.get(setting, None) for setting in settings] == ["1g", None]
