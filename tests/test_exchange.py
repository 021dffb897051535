"""Test CSV ingestion and NDJSON export and import through the library and CLI. All patient data is synthetic."""

import csv
import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from patientfold import cli
from patientfold.functions.fhir import serialize_resource
from patientfold.plans.exchange import export_patients, load_delivery
from patientfold.settings import RegistrySettings
from patientfold.sources.csv_extracts import DeliveryError, read_csv_extracts
from patientfold.sources.extracts import ADDRESSES, ANSWERS, EXTRACT_COLUMNS, PATIENTS
from patientfold.sources.files import replace_table
from patientfold.sources.ndjson import read_lines
from tests.awkward_tables import generate_edge_case_tables
from tests.support import to_multiset, spark_activity, run_reference_sql

SETTINGS = RegistrySettings(date(2024, 1, 1))

FILES = {
    "patients": """ipp,nom_naissance,nom_usuel,prenoms,date_naissance,sexe,date_deces,date_fin_validite,
000000012,Tessel,d'Orvé,"[""anne-lou "",""zoë""]",17/05/1980,2,,,
000000007,TESSEL,,"[""Anne""]",1980-05-17,F,,2015-01-01,
 000000030 ,Ulm,,"[""Ivo""]",,,2020/03/04,2023-12-31,
""",
    "identifiants_ipp": "ipp,statut,ipp_principal,date_modification\r\n000000007,DÉPRÉCIÉ,000000012,2015-01-01\r\n",
    "adresses": """ipp,ligne_adresse,code_postal,ville,pays,type_adresse,date_debut,date_fin
000000012,"rés. ""Les Ifs"", 4b r. haute
bât. 1\\2",01000,saint-ul,FRANCE,actuelle,2015-01-02,
000000007,9 bd bas,,Orvé,,ancienne,01-02-2001,2015-01-01
""",
    "opposition_recherche": "date_recueil,ipp,opposition\n2010-01-01,000000007,Opposé\n2010-01-01,000000099,O\n",
}

EXPECTED_LINES = [
    '{"resourceType":"Patient","id":"000000012","identifier":['
    '{"system":"https://hospital.example/ipp","use":"usual","value":"000000012"},'
    '{"system":"https://hospital.example/ipp","use":"old","value":"000000007"}],"active":true,"name":['
    '{"use":"official","family":"TESSEL","given":["Anne-Lou","Zoë"]},'
    '{"use":"usual","family":"D\'ORVÉ","given":["Anne-Lou","Zoë"]}],"gender":"female","birthDate":"1980-05-17",'
    '"address":[{"use":"home","line":["Rés. \\"Les Ifs\\", 4B Rue Haute\\nBât. 1\\\\2"],"city":"Saint-Ul",'
    '"postalCode":"01000","country":"France","period":{"start":"2015-01-02"}},'
    '{"use":"old","line":["9 Boulevard Bas"],"city":"Orvé","period":{"start":"2001-02-01","end":"2015-01-01"}}],'
    '"extension":[{"url":"https://hospital.example/opposition","valueBoolean":true}]}',
    '{"resourceType":"Patient","id":"000000030","identifier":['
    '{"system":"https://hospital.example/ipp","use":"usual","value":"000000030"}],"active":false,'
    '"name":[{"use":"official","family":"ULM","given":["Ivo"]}],"gender":"unknown","deceasedDateTime":"2020-03-04"}',
]


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, text in FILES.items():
        (input_dir / f"{name}.csv").write_bytes(text.encode())
    return input_dir


def read_exported_lines(output_dir):
    files = (output_dir / "patients_fhir").rglob("part-*")
    return sorted(
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")
        if line
    )


def read_csv_extract(spark, input_dir, name):
    return read_csv_extracts(spark, input_dir, names=[name])[name]


def write_csv(path, columns, rows, line_end="\n", quoting=csv.QUOTE_NOTNULL):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, lineterminator=line_end, quoting=quoting)
        writer.writeheader()
        writer.writerows(rows)


def test_export_overwrites_output_of_interrupted_run(spark, delivery, tmp_path):
    stale_temp_dir = tmp_path / "out" / "patients_fhir" / "_temporary"
    stale_temp_dir.mkdir(parents=True)
    (stale_temp_dir / "part-00001.txt").write_text('{"id":"half-writ')
    (stale_temp_dir.parent / "part-00009.txt").write_text('{"id":"earlier"}\n')

    export = export_patients(spark, delivery, tmp_path / "out", SETTINGS)

    assert read_exported_lines(tmp_path / "out") == EXPECTED_LINES
    assert to_multiset(export.documents) == to_multiset(
        zip(["000000012", "000000030"], EXPECTED_LINES)
    )
    assert export.row_counts == {
        **{
            "patients": 3,
            "identifiants_ipp": 1,
            "adresses": 2,
            "opposition_recherche": 2,
        },
        **{"clean_patients": 3, "master_records": 2, "resources": 2},
    }


def test_exports_multi_file_extracts_to_single_file(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    for name, columns in EXTRACT_COLUMNS.items():
        for part in range(2):
            write_csv(
                tmp_path / f"{name}.csv" / f"{part}.csv", columns, tables[name][part::2]
            )

    export = export_patients(spark, tmp_path, tmp_path, SETTINGS, single_file=True)

    assert to_multiset(export.documents) == to_multiset(
        run_reference_sql(awkward_dir, "patient_documents")
    )
    assert len(list((tmp_path / "patients_fhir").glob("part-*"))) == 1


def test_header_only_files_produce_empty_export(spark, tmp_path):
    for name, columns in EXTRACT_COLUMNS.items():
        write_csv(tmp_path / f"{name}.csv", columns, [])
    assert set(
        export_patients(spark, tmp_path, tmp_path, multi_line=False).row_counts.values()
    ) == {0}


@pytest.mark.parametrize("quoting", [csv.QUOTE_NOTNULL, csv.QUOTE_MINIMAL])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("last", ["ends in\r", "nul\x00"])
def test_csv_values_round_trip(spark, tmp_path, line_end, quoting, last):
    values = [
        "007",
        "  padded ",
        "#not a comment",
        'a "b", c',
        "two\nlines",
        "cr\rlf\r\nend",
        "back\\",
        '\\"',
    ]
    values += ["é" * 5000, "\r\n", '"', '""', '"",",\x00"\n"', " ", "ipp", last]
    columns = EXTRACT_COLUMNS[ADDRESSES]
    rows = [dict.fromkeys(columns, value) for value in [*values, None, ""]]
    write_csv(tmp_path / "adresses.csv", columns, rows, line_end, quoting)
    assert to_multiset(read_csv_extract(spark, tmp_path, ADDRESSES)) == to_multiset(
        (value,) * 8 for value in [*values, None, None]
    )


@pytest.mark.parametrize(
    "text",
    [
        "ipp,opposition\n",
        "ipp,opposition,date_recueil,ipp\n",
        "1,O,\nipp,opposition,date_recueil\n",
        "",
    ],
)
def test_rejects_header_with_missing_or_duplicate_columns(spark, tmp_path, text):
    write_csv(
        tmp_path / f"{ANSWERS}.csv" / "a.csv",
        EXTRACT_COLUMNS[ANSWERS],
        [{"ipp": "1"}] * 9,
    )
    (tmp_path / f"{ANSWERS}.csv" / "faulty.csv").write_text(text)
    with pytest.raises(DeliveryError, match="faulty.csv"):
        read_csv_extract(spark, tmp_path, ANSWERS)


def test_reads_file_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / f"{ANSWERS}.csv").write_bytes(
        b'date_recueil,opposition,ipp\r\n,O,1\n,"a\r\nb",2\r\n\r\n,,\r\n,N,"3"\r\n'
    )
    expected = [
        ("1", "O", None),
        ("2", "a\r\nb", None),
        (None, None, None),
        ("3", "N", None),
    ]
    assert to_multiset(read_csv_extract(spark, tmp_path, ANSWERS)) == to_multiset(
        expected
    )


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    columns = EXTRACT_COLUMNS[PATIENTS]
    headers = {
        "a.csv": [*columns, ""],
        "b é+%.csv": [*columns[::-1], ""],
        "c.csv": ["remark", *columns[3:], *columns[:3]],
    }
    for name, header in headers.items():
        write_csv(
            tmp_path / "patients.csv" / name,
            header,
            [{column: f"my {column}" for column in columns}],
        )
    bom_file = tmp_path / "patients.csv" / "a.csv"
    bom_file.write_text(bom_file.read_text(), encoding="utf-8-sig")
    assert to_multiset(read_csv_extract(spark, tmp_path, PATIENTS)) == to_multiset(
        [[f"my {column}" for column in columns]] * 3
    )


def test_export_scans_each_extract_once(cluster_like, delivery, tmp_path):
    with spark_activity(cluster_like) as activity:
        export_patients(cluster_like, delivery, tmp_path, SETTINGS)
    assert (
        sum(
            plan.partition("Initial Plan")[0].count("FileScan csv")
            for plan in activity.plans
        )
        == 4
    )


def test_load_writes_reports_and_tables_for_downstream_jobs(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    output_dir = tmp_path / "out"
    for name, columns in EXTRACT_COLUMNS.items():
        write_csv(tmp_path / f"{name}.csv" / "0.csv", columns, tables[name][::2])
        write_csv(
            tmp_path / f"{name}.csv" / "1.csv",
            columns[::-1],
            tables[name][1::2],
            "\r\n",
        )

    cli.main(
        [
            "load",
            "--input",
            str(tmp_path),
            "--output",
            str(output_dir),
            "--run-date",
            "2024-01-01",
        ]
    )
    cli.main(
        [
            "run",
            "latest_opt_out",
            "--input",
            str(output_dir),
            "--output",
            str(output_dir),
        ]
    )

    for name in ("patient_audit_view", "address_timeline", "latest_opt_out"):
        assert to_multiset(spark.read.parquet(str(output_dir / name))) == to_multiset(
            run_reference_sql(awkward_dir, name)
        )
    expected_quarantine = [
        (*row[:3], [value or None for value in row[3]])
        for row in run_reference_sql(awkward_dir, "extract_quarantine")
    ]
    assert to_multiset(
        spark.read.parquet(str(output_dir / "extract_quarantine"))
    ) == to_multiset(expected_quarantine)


def test_load_is_idempotent_and_rejected_delivery_leaves_output_unchanged(
    spark, delivery, tmp_path
):
    output_dir = tmp_path / "out"
    counts = {
        "patients": 3,
        "identifiants_ipp": 1,
        "adresses": 2,
        "opposition_recherche": 2,
    }
    assert (
        load_delivery(spark, delivery, output_dir)
        == load_delivery(spark, delivery, output_dir)
        == counts
    )
    assert {
        name: spark.read.parquet(str(output_dir / f"{name}.parquet")).count()
        for name in counts
    } == counts

    files_before = sorted(output_dir.rglob("*"))
    (delivery / f"{ANSWERS}.csv").write_text("ipp,opposition\n")
    with pytest.raises(SystemExit, match=f"{ANSWERS}.csv does not name date_recueil"):
        cli.main(["load", "--input", str(delivery), "--output", str(output_dir)])
    with pytest.raises(DeliveryError, match="patients is missing"):
        load_delivery(spark, tmp_path, output_dir)
    assert sorted(output_dir.rglob("*")) == files_before


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "registry").mkdir()
    (tmp_path / "registry" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_table(spark.range(1), tmp_path, "registry")
    assert (tmp_path / "registry" / "notes.txt").exists()


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number} " + "x" * (number % 40) for number in range(1, 601)]
    (tmp_path / "a.ndjson").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.ndjson").write_text("\n".join(lines[100:]) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    assert to_multiset(read_lines(session, str(tmp_path))) == to_multiset(
        enumerate(lines, 1)
    )


def test_export_import_round_trip_is_lossless(spark, delivery, tmp_path, capsys):
    cli.main(
        [
            "export",
            "--input",
            str(delivery),
            "--output",
            str(tmp_path),
            "--run-date",
            "2024-01-01",
        ]
    )
    cli.main(
        [
            "import",
            "--input",
            str(tmp_path / "patients_fhir"),
            "--output",
            str(tmp_path),
        ]
    )

    imported_df = spark.read.parquet(str(tmp_path / "imported_resources")).drop(
        "line_id"
    )
    assert (
        sorted(
            line
            for (line,) in imported_df.select(
                serialize_resource(F.struct("*"))
            ).collect()
        )
        == EXPECTED_LINES
    )
    assert "2 resources imported" in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "research_cohort" in capsys.readouterr().out

    cli.main(
        [
            "run",
            "patient_documents",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--opt-out-url",
            "urn:no",
        ]
    )
    documents = spark.read.parquet(str(tmp_path / "patient_documents")).collect()
    extensions = [
        extension
        for row in documents
        for extension in json.loads(row.patient_fhir).get("extension", [])
    ]
    assert {extension["url"] for extension in extensions} == {"urn:no"}
