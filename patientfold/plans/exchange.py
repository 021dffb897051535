"""The main job, which exports four CSV extracts as one FHIR R4 Patient per person, and the load and import jobs."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patientfold.operators import external
from patientfold.operators.addresses import build_address_timeline
from patientfold.operators.consolidation import Consolidation
from patientfold.operators.quality import (
    explode_rule_violations,
    build_downstream_stages,
    validate_extracts,
    get_quarantined_rows,
    count_stage_rows,
)
from patientfold.operators.registry_reports import build_audit_view
from patientfold.settings import RegistrySettings
from patientfold.sources.csv_extracts import materialize_extracts, read_csv_extracts
from patientfold.sources.files import replace_table
from patientfold.sources.ndjson import write_documents
from patientfold.sources.scratch import run_concurrently, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """The exported documents, as (id, patient_fhir), and the row count of each stage."""

    documents: DataFrame
    row_counts: dict[str, int]


def export_patients(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: RegistrySettings | None = None,
    single_file: bool = False,
    multi_line: bool = True,
) -> ExportResult:
    """Consolidate the CSV extracts in `input_dir` and write them as NDJSON to `<output_dir>/patients_fhir`.

    The resources depend only on the rows of the extracts and on `settings`, whose run date defaults to
    today. Existing output is overwritten, so the job is safe to rerun, including after a failure.
    See `write_documents` for `single_file` and `read_csv_extracts` for `multi_line`.
    """
    extracts, row_counts = materialize_extracts(
        read_csv_extracts(spark, input_dir, multi_line)
    )
    consolidation = Consolidation.of(extracts)
    documents = write_documents(
        consolidation.documents(settings or RegistrySettings()), output_dir, single_file
    )
    return ExportResult(
        documents,
        _log_row_counts(
            row_counts
            | dict(
                count_stage_rows(
                    build_downstream_stages(consolidation, documents)
                ).collect()
            )
        ),
    )


def load_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: RegistrySettings | None = None,
    multi_line: bool = True,
) -> dict[str, int]:
    """Load the CSV extracts in `input_dir` into tables, write reports on them, and return their row counts.

    Writes `<extract>.parquet` to `output_dir`, so that it can be the input of every other job, along with
    `patient_audit_view`, `address_timeline` and `extract_quarantine`. Existing tables are overwritten.
    All files are validated and parsed first, so a rejected delivery leaves existing output unchanged.
    """
    extracts, row_counts = materialize_extracts(
        read_csv_extracts(spark, input_dir, multi_line)
    )
    consolidation = Consolidation.of(extracts)
    validated = validate_extracts(extracts, (settings or RegistrySettings()).run_date)
    tables = {
        **{f"{name}.parquet": rows for name, rows in extracts.items()},
        "address_timeline": build_address_timeline(consolidation.kept_addresses),
        "extract_quarantine": explode_rule_violations(get_quarantined_rows(validated)),
    }
    written = run_concurrently(
        {
            name: partial(replace_table, rows, output_dir, name)
            for name, rows in tables.items()
        }
    )
    audit_view = build_audit_view(
        consolidation.masters, written["address_timeline"], consolidation.latest_answers
    )
    replace_table(audit_view, output_dir, "patient_audit_view")
    return _log_row_counts(row_counts)


def import_patients(lines: DataFrame, output_dir: str) -> DataFrame:
    """Store NDJSON `lines` as the nested table `imported_resources`, deduplicated by id, and return that table.

    Lines that do not contain a Patient with an id are written to `unusable_lines`.
    """
    parsed = materialize(external.parse_lines(lines), "lines")
    replace_table(external.unusable_lines(parsed), output_dir, "unusable_lines")
    return replace_table(
        external.get_latest_resources(parsed), output_dir, "imported_resources"
    )


def _log_row_counts(row_counts: dict[str, int]) -> dict[str, int]:
    for stage, n_rows in row_counts.items():
        log.info("%-24s%12d rows", stage, n_rows)
    return row_counts
