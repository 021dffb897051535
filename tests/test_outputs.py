"""Test the side output tables that jobs write and how jobs handle empty input."""

from functools import partial

import pytest

from patientfold.catalog import JOBS
from patientfold.operators.quality import VALIDATED_EXTRACTS
from patientfold.operators.registry_reports import STRUCTURE_RULES
from patientfold.sources.extracts import EXTRACT_COLUMNS, read_table
from tests.support import (
    answer,
    to_multiset,
    patient,
    run_in_parallel,
    spark_activity,
    run_reference_sql,
    write_tables,
)

EMPTY_INPUT_ROW_COUNTS = {
    "stage_row_counts": 7,
    "anomaly_counters": 12,
    "extract_column_profile": 23,
    "approx_extract_overlap": 6,
    "opt_out_rates": 1,
}


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_accepted_and_quarantined_rows_reconcile_with_input(
    spark, awkward_dir, tmp_path, written
):
    JOBS["extract_quarantine"](spark, awkward_dir, tmp_path)
    quarantine_rows = written("quarantine").collect()
    for name in VALIDATED_EXTRACTS:
        quarantined = to_multiset(
            row.raw_values for row in quarantine_rows if row.extract_name == name
        )
        assert quarantined + to_multiset(written(f"accepted_{name}")) == to_multiset(
            read_table(spark, awkward_dir, name)
        )


def test_quarantine_scans_each_extract_once(spark, awkward_dir, tmp_path):
    with spark_activity(spark) as activity:
        JOBS["extract_quarantine"](spark, awkward_dir, tmp_path)
    assert [
        sum(f"{name}.parquet" in plan for plan in activity.plans)
        for name in VALIDATED_EXTRACTS
    ] == [1, 1, 1]


def test_csv_load_is_idempotent_and_routes_each_record_to_one_table(
    spark, awkward_dir, tmp_path, written
):
    JOBS["csv_record_load"](spark, awkward_dir, tmp_path)
    records = JOBS["csv_record_load"](spark, awkward_dir, tmp_path).collect()
    for name, columns in EXTRACT_COLUMNS.items():
        assert written(f"loaded_{name}").columns == list(columns)
        assert to_multiset(written(f"loaded_{name}")) == to_multiset(
            r.fields for r in records if r.extract_name == name and r.fields
        )
    rejected_df = written("rejected_records")
    assert to_multiset(rejected_df.drop("csv_text")) == to_multiset(
        record[:3] for record in records if record.status != "loaded"
    )


def test_new_opt_out_removes_patient_from_stored_cohort(spark, tmp_path, written):
    patients = [patient("a"), patient("b")]
    opt_out_answers = [answer("a", "O", "2020-01-01"), answer("a", "?", "2021-01-01")]
    JOBS["research_cohort"](
        spark, write_tables(tmp_path / "before", patients=patients), tmp_path
    )
    updated_dir = write_tables(
        tmp_path / "after", patients=patients, opposition_recherche=opt_out_answers
    )
    JOBS["research_cohort"](spark, updated_dir, tmp_path)
    assert to_multiset(written("research_cohort")) == to_multiset(
        [("b", ["b"], "no_answer", None)]
    )


def test_structure_check_writes_summary_counts(spark, awkward_dir, tmp_path, written):
    violations = JOBS["registry_structure_check"](
        spark, awkward_dir, tmp_path
    ).collect()
    n_checked = len(run_reference_sql(awkward_dir, "master_records"))
    expected = [
        (rule, n_checked, sum(row.rule == rule for row in violations))
        for rule in STRUCTURE_RULES
    ]
    assert to_multiset(written("structure_summary")) == to_multiset(expected)


def test_rejected_lines_are_written_with_raw_text(spark, tmp_path, written):
    # Synthetic lines; the last is accepted even though its name has the wrong JSON type.
    lines = [
        '{"id":',
        '{"resourceType":"Group","id":"a"}',
        '{"resourceType":"Patient","id":1}',
    ]
    lines.append('{"name":7,"resourceType":"Patient","id":"a","gender":"male"}')
    rows = [
        {"line_id": line_id, "json_text": text} for line_id, text in enumerate(lines)
    ]

    imported_df = JOBS["fhir_ndjson_import"](
        spark, write_tables(tmp_path / "in", external_resources=rows), tmp_path
    )

    assert to_multiset(imported_df.select("id", "family", "gender")) == to_multiset(
        [("a", None, "male")]
    )
    assert to_multiset(written("unusable_lines")) == to_multiset(
        zip(range(3), ["malformed", "wrong_type", "missing_id"], lines)
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_in_parallel(
        {
            name: partial(lambda job: job(spark, data_dir).collect(), job)
            for name, job in JOBS.items()
        }
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
