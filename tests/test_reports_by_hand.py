"""Compare reports with manually computed rows, with one case per rule. All patient data is synthetic."""

import hmac
import json
from datetime import date
from functools import partial

import pytest

from patientfold import cli
from patientfold.catalog import JOBS
from patientfold.operators.release import pseudonymize
from tests.support import (
    address,
    answer,
    to_multiset,
    evaluate,
    message,
    patient,
    redirect,
    run_in_parallel,
    write_tables,
)

HOME = {"code_postal": "01000", "ville": "Ul"}


def day(iso_date):
    return date.fromisoformat(iso_date)


def patients(*ids):
    return [patient(ipp) for ipp in ids]


def address_period(ipp, start_day, end_day=None, line="1 rue Haute", **overrides):
    """Build an address row whose start and end dates are the given days of January 2020."""
    return address(
        ipp,
        line,
        *(
            day_of_month and f"2020-01-{day_of_month:02d}"
            for day_of_month in (start_day, end_day)
        ),
        **{**HOME, **overrides},
    )


def locality_rows(*pairs):
    return [{"code_postal": postcode, "ville": city} for postcode, city in pairs]


def redirect_stub(deprecated_id, master_id):
    link = [{"other": {"reference": f"Patient/{master_id}"}, "type": "replaced-by"}]
    return {
        "resourceType": "Patient",
        "id": deprecated_id,
        "active": False,
        "link": link,
    }


def hmac_sha256(text, key="study-2024"):
    return hmac.new(key.encode(), text.encode(), "sha256").hexdigest()


MERGED_RECORDS = {
    "patients": [
        patient("m", "Tessel", None, None, "I"),
        patient("x", "tessel", ["Ana"], "17/05/1980", nom_usuel="Ulm"),
        patient("y", "Tessél", ["Anna"], "1980-05-17", None),
    ],
    "identifiants_ipp": [redirect("x", "m"), redirect("y", "m")],
}

CONSENT_CHANGES = {
    "patients": [patient("a"), patient("b", born=None, sex="M")],
    "opposition_recherche": [
        *(
            answer("a", text, f"2020-{month_day}")
            for text, month_day in [("N", "01-05"), ("N", "02-01"), ("O", "02-01")]
        ),
        *(
            answer("a", text, f"2020-{month_day}")
            for text, month_day in [("O", "02-09"), ("?", "03-01"), ("N", "04-10")]
        ),
        answer("a", "O"),
        answer("ghost", "O", "2020-02-02"),
    ],
}

CASES = {
    "redirect_anomalies": (
        {
            "patients": patients("m", "n", "self", "fine"),
            "identifiants_ipp": [
                *[
                    redirect("none", " "),
                    redirect("self", "self"),
                    redirect("two", "m"),
                    redirect("two", "n"),
                ],
                *[
                    redirect("far", "fine"),
                    redirect("fine", "m"),
                    redirect("lost", "ghost"),
                    redirect(" ", "m"),
                ],
                *[
                    redirect("both", "m"),
                    redirect("both", None, "actif"),
                    redirect("odd", "m", None),
                ],
            ],
        },
        [
            *[
                ("none", "no_target"),
                ("self", "self_redirect"),
                ("two", "several_targets"),
                ("far", "chained"),
            ],
            *[
                ("lost", "target_without_patient"),
                ("both", "also_active"),
                ("odd", "unknown_status"),
            ],
        ],
    ),
    "dropped_rows": (
        {
            "patients": patients("m", "near", "far", "lost", None, " "),
            "identifiants_ipp": [
                redirect("far", "near"),
                redirect("near", "m"),
                redirect("lost", "ghost"),
            ],
            "adresses": [address("stranger"), address("stranger"), address("near")],
        },
        [
            *[
                ("patients", None, "missing_id", 2),
                ("patients", "far", "target_redirected", 1),
            ],
            *[
                ("patients", "lost", "target_without_patient", 1),
                ("adresses", "stranger", "unknown_id", 2),
            ],
        ],
    ),
    "latest_id_status": (
        {
            "identifiants_ipp": [
                *[
                    redirect("back", "m"),
                    redirect("back", "m", "ACTIF", date_modification="01/02/2020"),
                ],
                *[
                    redirect("tie", "n"),
                    redirect("tie", "m"),
                    redirect("tie", None, "ACTIF"),
                    redirect("odd", "m", "?"),
                ],
            ]
        },
        [
            ("back", "ACTIF", None, day("2020-02-01"), 1),
            ("tie", "DEPRECIE", "m", None, 1),
            ("odd", None, None, None, 0),
        ],
    ),
    "identifier_crosswalk": (
        {
            "patients": patients("m", "n", "x"),
            "identifiants_ipp": [
                redirect("x", "m"),
                redirect("two", "m"),
                redirect("two", "n"),
                redirect("far", "x"),
            ],
        },
        [
            *[
                ("m", "m", "usual", True, 1),
                ("n", "n", "usual", True, 1),
                ("x", "m", "old", True, 1),
            ],
            *[("two", "m", "old", False, 2), ("two", "n", "old", False, 2)],
        ],
    ),
    "identity_conflicts": (
        MERGED_RECORDS,
        [
            ("m", "birth_name", ["TESSEL", "TESSÉL"], "TESSEL"),
            ("m", "first_given", ["Ana", "Anna"], None),
        ],
    ),
    "identity_gap_suggestions": (
        MERGED_RECORDS,
        [
            ("m", "usual_name", "ULM", ["x"]),
            ("m", "birth_date", "1980-05-17", ["x", "y"]),
            ("m", "gender", "female", ["x"]),
        ],
    ),
    "patient_provenance": (
        {
            "patients": [
                patient("m"),
                patient(" m", "TESSEL", sex="2"),
                patient("m", born=None),
                *patients("x", "n"),
            ],
            "identifiants_ipp": [redirect("x", "m")],
            "adresses": [
                address_period("m", 1, 5),
                address_period("x", 1, 5),
                address_period("x", 9, line=None),
                address_period("m", 7, line=None),
                address_period("?", 1),
            ],
            "opposition_recherche": [
                answer("x", "O"),
                answer("x", "oui"),
                answer("m", "N"),
                answer("n", "?"),
            ],
        },
        [
            *[
                ("m", "identity", 1, ["m"], 2, False),
                ("n", "identity", 1, ["n"], 1, False),
            ],
            *[("m", "address", 1, ["x"], 1, True), ("m", "opt_out", 1, ["x"], 2, True)],
            *[
                ("m", "address", 2, ["m", "x"], 2, False),
                ("m", "address", 3, ["m", "x"], 2, False),
            ],
        ],
    ),
    "address_period_merge": (
        {
            "adresses": [
                address_period("a", *days)
                for days in [
                    (1, 9),
                    (2, 3),
                    (2, 3),
                    (10, 12),
                    (14,),
                    (20, 21),
                    (13, 12),
                    (None, 13),
                ]
            ]
        },
        [
            (
                "a",
                "1 Rue Haute",
                "Ul",
                "01000",
                day("2020-01-01"),
                day("2020-01-12"),
                4,
            ),
            ("a", "1 Rue Haute", "Ul", "01000", day("2020-01-14"), None, 2),
        ],
    ),
    "address_gaps_overlaps": (
        {
            "adresses": [
                address_period("a", *days, line=f"{days[0]} x")
                for days in [(1, 9), (3, 4), (10, 12), (16,), (20,)]
            ]
        },
        [("a", 4, "overlap", 2), ("a", 2, "gap", 3), ("a", 1, "overlap", None)],
    ),
    "address_at_answer": (
        {
            "patients": patients("a"),
            "adresses": [
                address_period("a", 5),
                address_period("a", 10, 12, "2 rue Basse"),
                address_period("a", None, line="3 rue Neuve"),
            ],
            "opposition_recherche": [
                answer("a", "?", f"2020-01-{day_of_month:02d}")
                for day_of_month in (4, 12, 12, 13)
            ],
        },
        [
            ("a", day("2020-01-04"), None, None, None, None),
            ("a", day("2020-01-12"), 1, "2 Rue Basse", "01000", "Ul"),
            ("a", day("2020-01-13"), 2, "1 Rue Haute", "01000", "Ul"),
        ],
    ),
    "home_address_audit": (
        {
            "patients": patients(
                "none", "ended", "future", "undated", "two", "former", "fine"
            ),
            "adresses": [
                *[
                    address_period("ended", 1, 2),
                    address("future", start="2024-01-02"),
                    address_period("undated", None),
                ],
                *[
                    address_period("two", 1),
                    address_period("two", 2, line="2 rue Basse"),
                    address_period("former", 1, type_adresse=" Ancienne"),
                ],
                address("fine", start="2024-01-01", end="2024-01-01", **HOME),
            ],
        },
        [
            *[
                ("none", "no_address"),
                ("ended", "home_ended"),
                ("future", "home_in_future"),
                ("two", "other_open"),
            ],
            *[
                ("future", "home_incomplete"),
                ("undated", "home_undated"),
                ("former", "labelled_former"),
            ],
        ],
    ),
    "shared_home_addresses": (
        {
            "patients": [
                *patients("b", "moved"),
                patient("c", None),
                patient("d", "Ulm", date_deces="2021-01-01"),
            ],
            "adresses": [
                *(address_period(ipp, 1) for ipp in ("a", "b", "c", "d", "moved")),
                address_period("moved", 2, line="2 rue Basse"),
            ],
        },
        [("1 Rue Haute", "01000", "Ul", 3, 2, "b")],
    ),
    "postcode_city_check": (
        {
            "postal_directory": locality_rows(
                ("01000", "Saint-Orvé"), ("02000", "Ul"), ("02001", "Ul")
            ),
            "adresses": [
                *locality_rows(
                    ("01000", "saint orve"),
                    ("01000", "Saint Orve"),
                    (None, "Saint-Orvé"),
                    ("2000", "Ul"),
                ),
                *locality_rows(("99999", "Saint-Orvé"), ("02000", None)),
                address("a", pays="Suisse", **HOME),
            ],
        },
        [
            *[
                ("01000", "Saint Orve", "ok", None, 2),
                (None, "Saint-Orvé", "missing_postcode", "01000", 1),
            ],
            *[
                ("2000", "Ul", "bad_format", None, 1),
                ("99999", "Saint-Orvé", "unknown_postcode", "01000", 1),
            ],
            ("02000", None, "city_mismatch", None, 1),
        ],
    ),
    "city_spelling_suggestions": (
        {
            "postal_directory": locality_rows(("01000", "Orvé"), ("02000", "Orva")),
            "adresses": locality_rows(
                (None, "orve"),
                (None, "Orvo"),
                (None, "orvo"),
                (None, "Torvel"),
                (None, "Ulm"),
            ),
        },
        [("Orvo", "Orva", 1, 2), ("Torvel", "Orvé", 2, 1), ("Ulm", None, None, 1)],
    ),
    "lost_opt_outs": (
        {
            "patients": patients("blank", "shown", "withdrawn"),
            "identifiants_ipp": [redirect("old", "withdrawn")],
            "opposition_recherche": [
                *[answer(ipp, "O", "2020-01-01") for ipp in ("blank", "shown", "old")],
                *[
                    answer("blank", "", "2021-01-01"),
                    answer("withdrawn", "N", "2021-01-01"),
                    answer("ghost", "O"),
                ],
            ],
        },
        [
            ("blank", day("2020-01-01"), "hidden_by_blank"),
            ("ghost", None, "no_patient"),
        ],
    ),
    "cohort_objection_leaks": (
        {
            "patients": [
                patient("m", "Dulpin"),
                patient("twin", "Tessel"),
                patient("typo", "Tesel"),
                patient("z", "Ravix"),
            ],
            "identifiants_ipp": [redirect("far", "near"), redirect("near", "m")],
            "opposition_recherche": [
                answer("far", "O", "2020-01-01"),
                answer("typo", "O"),
            ],
        },
        [("m", "far", day("2020-01-01")), ("twin", "typo", None)],
    ),
    "opt_out_periods": (
        CONSENT_CHANGES,
        [
            *[
                ("a", day("2020-01-05"), day("2020-01-31"), False, 1),
                ("a", day("2020-04-10"), None, False, 1),
            ],
            *[
                ("a", day("2020-02-01"), day("2020-04-09"), True, 2),
                ("ghost", day("2020-02-02"), None, True, 1),
            ],
        ],
    ),
    "opt_out_monthly_trend": (
        CONSENT_CHANGES,
        [(day("2020-02-01"), 1, 0, 1), (day("2020-04-01"), 0, 1, 0)],
    ),
    "opt_out_rates": (
        CONSENT_CHANGES,
        [
            *[
                (*group, 1, 1, 0, 0.0)
                for group in [("female", "1980"), ("female", "all"), ("all", "1980")]
            ],
            *[
                (*group, 1, 0, 0, None)
                for group in [("male", "unknown"), ("male", "all"), ("all", "unknown")]
            ],
            ("all", "all", 2, 1, 0, 0.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).collect()

    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in CASES.items()
    }
    return run_in_parallel(
        {
            name: partial(run_job, name, input_dir)
            for name, input_dir in input_dirs.items()
        }
    )


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(outcomes, name):
    assert to_multiset(outcomes[name].result()) == to_multiset(CASES[name][1])


def test_every_redirected_id_has_stub_or_rejection_reason(spark, tmp_path):
    links = {
        "a": "b",
        "b": "c",
        "c": "m",
        "p": "q",
        "q": "p",
        "lost": "ghost",
        "x?y": "m",
        "z": "n_1",
        "two": "m",
    }
    redirects = [*(redirect(*link) for link in links.items()), redirect("two", "b")]
    data_dir = write_tables(
        tmp_path / "in", patients=patients("m", "b", "n_1"), identifiants_ipp=redirects
    )

    stubs = JOBS["replaced_patient_stubs"](spark, data_dir, tmp_path).collect()

    assert {row.id: json.loads(row.patient_fhir) for row in stubs} == {
        deprecated_id: redirect_stub(deprecated_id, "m") for deprecated_id in "abc"
    }
    assert dict(
        spark.read.parquet(str(tmp_path / "rejected_stubs"))
        .select("id", "reason")
        .collect()
    ) == {
        **{"p": "cycle", "q": "cycle", "lost": "no_patient"},
        **{"x?y": "invalid_id", "z": "invalid_target", "two": "ambiguous"},
    }


def test_change_bundles_replace_merged_ids_with_stubs_and_reject_invalid_ids(
    spark, tmp_path
):
    redirect_updates = [
        redirect("a", "m"),
        redirect("b", "ghost"),
        redirect("undone", None, "ACTIF"),
        redirect("back", None, "ACTIF"),
    ]
    feed = [
        message(message_id, "identifiants_ipp", row, "2024-01-01 09:00")
        for message_id, row in enumerate(redirect_updates)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        patients=patients("a", "b", "m", "back"),
        identifiants_ipp=[
            redirect("older", "a"),
            redirect("undone", "m"),
            redirect("back", "m"),
            redirect("same", "m"),
        ],
        extract_updates=[
            *feed,
            message(9, "patients", patient("12 3?x=1\t"), "2024-01-01 09:00"),
        ],
    )

    entries = json.loads(
        JOBS["fhir_change_bundles"](spark, data_dir, tmp_path).first().bundle_fhir
    )["entry"]

    expected_methods = {
        "a": "PUT",
        "b": "DELETE",
        "back": "PUT",
        "m": "PUT",
        "older": "PUT",
        "undone": "DELETE",
    }
    assert [entry["request"] for entry in entries] == [
        {"method": method, "url": f"Patient/{patient_id}"}
        for patient_id, method in expected_methods.items()
    ]
    assert (entries[0]["resource"], entries[4]["resource"]) == (
        redirect_stub("a", "m"),
        redirect_stub("older", "m"),
    )
    assert entries[2]["resource"]["active"]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "rejected_changes")).select("id")
    ) == to_multiset([("12 3?x=1\t",)])


@pytest.mark.parametrize("key", ["k", "é" * 32, "long " * 20])
def test_pseudonymize_returns_hmac_of_id(spark, key):
    # These are dummy keys used only for testing.
    assert evaluate(spark, lambda _: pseudonymize("text", key), ["007", "Zoë"]) == [
        hmac_sha256("007", key),
        hmac_sha256("Zoë", key),
    ]


def test_research_release_generalizes_progressively_and_excludes_opt_outs(
    spark, tmp_path, monkeypatch
):
    birth_years = {
        "a": 1980,
        "b": 1980,
        "c": 1981,
        "d": 1989,
        "e": 1975,
        "f": 1976,
        "g": 1950,
        "h": None,
        "i": None,
        "no": 1950,
        "leak": 1950,
    }
    data_dir = write_tables(
        tmp_path / "in",
        patients=[
            patient(ipp, ipp * 5, born=year and f"{year}-05-17")
            for ipp, year in birth_years.items()
        ],
        adresses=[
            *(address_period(ipp, 1) for ipp in "abcde"),
            address_period("f", 1, pays="Suisse"),
        ],
        identifiants_ipp=[redirect("far", "near"), redirect("near", "leak")],
        opposition_recherche=[answer("no", "O"), answer("far", "O")],
    )
    command = [
        "run",
        "research_release",
        "--input",
        data_dir,
        "--output",
        str(tmp_path),
        "--min-group-size",
        "2",
    ]
    monkeypatch.delenv(cli.STUDY_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match="needs a secret"):
        cli.main(command)

    # This is a dummy key used only for testing.
    monkeypatch.setenv(cli.STUDY_KEY_VARIABLE, "made-up key")
    cli.main(command)

    groups = {
        "ab": (1, 1980, "01"),
        "hi": (1, None, "none"),
        "cd": (2, 1980, "01"),
        "ef": (3, 1970, "all"),
    }
    expected = [
        (hmac_sha256(ipp, "made-up key"), level, "female", *quasi_identifiers)
        for ids, (level, *quasi_identifiers) in groups.items()
        for ipp in ids
    ]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "research_release"))
    ) == to_multiset(expected)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "release_summary"))
    ) == to_multiset([(4, 2, 2, 1)])
