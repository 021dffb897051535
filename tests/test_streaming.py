"""Test that streaming jobs produce the expected results despite out-of-order messages, duplicates and crashes."""

import random
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from patientfold.catalog import JOBS
from patientfold.sources import batch_store
from patientfold.sources.extracts import UPDATES
from patientfold.streaming import jobs
from patientfold.streaming.feed import read_feed
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    address,
    answer,
    to_multiset,
    message,
    patient,
    redirect,
    run_in_parallel,
    spark_activity,
    run_reference_sql,
    write_table,
    write_tables,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run each job three times: crash just before its first commit, crash just after, then finish with more input."""
    tables = generate_edge_case_tables(seed=2, n_ids=60)
    feed = random.Random(0).sample(tables[UPDATES], len(tables[UPDATES]))
    data_dir = tmp_path_factory.mktemp("tables")
    output_dir = tmp_path_factory.mktemp("streams")
    write_tables(data_dir, **{**tables, UPDATES: feed[:80]})
    original_touch = batch_store.touch

    def run_job(name):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        return JOBS[name](session, str(data_dir), str(output_dir)).collect()

    def simulate_crash(after_commit, session, path):
        is_initial_batch = "0000000000-" in path
        if is_initial_batch or after_commit:
            original_touch(session, path)
        if not is_initial_batch:
            raise OSError("made-up crash")

    def run_all_jobs():
        return run_in_parallel(
            {name: partial(run_job, name) for name in STREAMING_JOBS}
        )

    failed_runs = []
    for after_commit in (False, True):
        with patch.object(batch_store, "touch", partial(simulate_crash, after_commit)):
            failed_runs.append(run_all_jobs())
    write_table(data_dir / f"{UPDATES}.parquet" / "later.parquet", UPDATES, feed[60:])
    return data_dir, output_dir, failed_runs, run_all_jobs()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_messages_are_processed_exactly_once(outcomes, name):
    data_dir, _, failed_runs, final_run = outcomes
    for failed_run in failed_runs:
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            failed_run[name].result()
    assert to_multiset(final_run[name].result()) == to_multiset(
        run_reference_sql(data_dir, name)
    )


def test_landing_tables_contain_raw_columns_of_source_extract(spark, outcomes):
    landing_df = spark.read.parquet(
        str(outcomes[1] / "landing" / "opposition_recherche")
    )
    assert landing_df.columns[:6] == [
        "message_id",
        "sent_at",
        "received_at",
        "ipp",
        "opposition",
        "date_recueil",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_opt_out",
        "stream_home_address",
        "stream_missing_answers",
        "stream_deprecated_id_alerts",
    ],
)
def test_incremental_update_for_single_id_reads_small_fraction_of_stored_rows(
    spark, tmp_path, name
):
    def build_patient_messages(patient_index, first_message_id):
        rows_by_extract = {
            "patients": patient(f"old{patient_index}"),
            "adresses": address(f"old{patient_index}"),
        }
        rows_by_extract["opposition_recherche"] = answer(f"old{patient_index}", "O")
        return [
            message(
                first_message_id + offset, *entry, f"2024-01-0{1 + 3 * offset} 12:00"
            )
            for offset, entry in enumerate(rows_by_extract.items())
        ]

    n_ids, session = 3000, spark.newSession()
    session.conf.set(batch_store.BUCKETS_SETTING, "30")
    redirects = [redirect(f"old{i}", f"new{i}") for i in range(n_ids)]
    feed = [msg for i in range(n_ids) for msg in build_patient_messages(i, 3 * i)]
    data_dir = write_tables(
        tmp_path / "in", identifiants_ipp=redirects, extract_updates=feed
    )
    JOBS[name](session, data_dir, tmp_path)
    write_table(
        tmp_path / "in" / f"{UPDATES}.parquet" / "later.parquet",
        UPDATES,
        build_patient_messages(7, 3 * n_ids),
    )

    with spark_activity(session) as activity:
        JOBS[name](session, data_dir, tmp_path)
    assert 0 < activity.rows_read() < n_ids / 5


def test_late_arriving_answer_clears_flagged_admissions_in_preceding_24_hours(
    spark, tmp_path
):
    sent_times = [
        "2024-01-01 11:59:59",
        "2024-01-01 12:00",
        "2024-01-02 12:00",
        "2024-01-02 12:00:01",
    ]
    admissions = [
        message(message_id, "patients", patient("a"), sent_at)
        for message_id, sent_at in enumerate(sent_times)
    ]
    late_answer = message(
        9,
        "opposition_recherche",
        answer("a ", "N"),
        "2024-01-02 12:00",
        received="2024-01-07 00:00",
    )
    write_table(tmp_path / "feed" / "first.parquet", UPDATES, admissions)

    job = jobs.flag_missing_answers(
        read_feed(spark, str(tmp_path / "feed")),
        str(tmp_path / "out"),
        every="1 second",
    )
    try:
        job.query.processAllAvailable()
        assert job.read().count() == 4
        write_table(tmp_path / "second.parquet", UPDATES, [late_answer])
        (tmp_path / "feed" / "second.parquet").hardlink_to(tmp_path / "second.parquet")
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert sorted(row.message_id for row in job.read().collect()) == [0, 3]
