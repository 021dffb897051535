"""Scenario tests for the contents of Patient resources. Each scenario uses its own IDs, and all data is synthetic."""

import json
import random
from datetime import date

import pytest

from patientfold.operators.consent import latest_answers
from patientfold.plans import registry
from patientfold.plans.common import build_consolidation
from patientfold.settings import RegistrySettings
from tests.awkward_tables import generate_edge_case_tables
from tests.support import address, answer, to_multiset, patient, redirect, write_tables

PLAIN_PATIENTS = """merged-b merged-a chain-1 chain-2 chain-3 loop-1 loop-2 no-target blank-target orphan fork
    fork-left fork-right itself heir repeats overtaken twins ranking blank-address relented blanked torn undated"""

TABLES = {
    "patients": [
        *map(patient, PLAIN_PATIENTS.split()),
        patient("merged-z", name="Kept", born=None),
        patient("spelt-twice", sex="M"),
        patient("spelt-twice ", name="tessel", born="17/05/1980", sex="1"),
        patient("conflict", name="Aaa", born=None),
        patient("conflict", name="Zzz"),
        patient("conflict", name="Mmm"),
        patient("bare", name="  ", given=[None, " "], born=None, sex=None),
        patient("married", nom_usuel="tessel"),
        patient("ended", date_fin_validite="2023-12-31"),
        patient("ending", date_fin_validite="01/01/2024", date_deces="2020/03/04"),
        patient(None),
        patient("  "),
    ],
    "identifiants_ipp": [
        redirect("merged-b", "merged-z"),
        redirect("merged-b", "merged-z"),
        redirect(" merged-a", "merged-z ", status="déprécié"),
        redirect("chain-1", "chain-2"),
        redirect("chain-2", "chain-3"),
        redirect("loop-1", "loop-2"),
        redirect("loop-2", "loop-1"),
        redirect("no-target", None),
        redirect("blank-target", "  "),
        redirect("orphan", "nobody"),
        redirect("fork", "fork-left"),
        redirect("fork", "fork-right"),
        redirect("itself", "itself"),
        redirect("recordless", "heir"),
        redirect("married", "heir", status="ACTIF"),
    ],
    "adresses": [
        address(
            "recordless",
            "5 bd bas",
            "2001-01-01",
            "2002-01-01",
            ville="ORVÉ",
            code_postal=" 1000",
            pays="france",
        ),
        address("repeats", start="2010-01-01", pays="France"),
        address("repeats", "1 RUE HAUTE", start="2012-01-01"),
        address("overtaken", start="2010-01-01"),
        address("overtaken", start="2011-01-01", end="2012-01-01"),
        *[address("twins", start="2010-01-01", end="2011-01-01")] * 2,
        address("ranking", "undated"),
        address("ranking", "older and open", start="2010-01-01"),
        address("ranking", "ends first", start="2030-01-01", end="2031-01-01"),
        address("ranking", "ends last", start="2030-01-01", end="9999-12-31"),
        address("ranking", "open b", start="2030-01-01"),
        address("ranking", "open a", start="2030-01-01"),
        address("blank-address", " "),
        address("nobody"),
    ],
    "opposition_recherche": [
        answer("merged-a", "oui", "2021-01-01"),
        answer("merged-z", "non", "2020-01-01"),
        answer("chain-1", "oui", "2020-01-01"),
        *[
            answer("relented", "O", "2020-01-01"),
            answer("relented", "N", "02/01/2020"),
            answer("relented", "O"),
        ],
        *[answer("blanked", "O", "2020-01-01"), answer("blanked", " ", "2021-01-01")],
        *[
            answer("torn", "N", "2020-01-01"),
            answer("torn", "O", "2020-01-01"),
            answer("torn", None, "2020-01-01"),
        ],
        answer("undated", "N"),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("scenarios"), **TABLES)


@pytest.fixture(scope="module")
def resources(spark, data_dir):
    rows = registry.patient_documents(spark, data_dir).collect()
    assert len({row.id for row in rows}) == len(rows)
    return {row.id: json.loads(row.patient_fhir) for row in rows}


def get_identifiers(resource):
    return [
        (identifier["use"], identifier["value"])
        for identifier in resource["identifier"]
    ]


def objection(resource):
    return resource["extension"][0]["valueBoolean"] if "extension" in resource else None


def test_merged_patient_lists_master_id_first_and_uses_only_master_demographics(
    resources,
):
    merged = resources["merged-z"]
    assert get_identifiers(merged) == [
        ("usual", "merged-z"),
        ("old", "merged-a"),
        ("old", "merged-b"),
    ]
    assert merged["name"][0]["family"] == "KEPT"
    assert "birthDate" not in merged
    assert objection(merged) is True


def test_single_hop_resolution_drops_chain_starts_cycles_and_dangling_redirects(
    resources,
):
    assert get_identifiers(resources["chain-3"]) == [
        ("usual", "chain-3"),
        ("old", "chain-2"),
    ]
    assert objection(resources["chain-3"]) is None
    assert not {
        "chain-1",
        "chain-2",
        "loop-1",
        "loop-2",
        "orphan",
        "nobody",
        "",
        None,
    } & set(resources)


def test_multi_hop_resolution_preserves_all_patient_ids(spark, data_dir):
    resources = {
        row.id: json.loads(row.patient_fhir)
        for row in registry.registry_multi_hop(spark, data_dir).collect()
    }
    listed_ids = sorted(
        value
        for resource in resources.values()
        for _, value in get_identifiers(resource)
    )
    assert listed_ids == sorted(
        {(row["ipp"] or "").strip() for row in TABLES["patients"]} - {""}
    )
    assert objection(resources["chain-3"]) is True


@pytest.mark.parametrize("ipp", ["no-target", "blank-target", "itself", "married"])
def test_id_without_effective_redirect_is_its_own_master(resources, ipp):
    assert get_identifiers(resources[ipp]) == [("usual", ipp)]


def test_id_with_two_targets_is_listed_under_both(resources):
    assert ("old", "fork") in get_identifiers(resources["fork-left"])
    assert ("old", "fork") in get_identifiers(resources["fork-right"])


def test_deprecated_id_without_patient_record_contributes_address_but_no_identifier(
    resources,
):
    assert get_identifiers(resources["heir"]) == [("usual", "heir")]
    assert resources["heir"]["address"] == [
        {
            "use": "home",
            "line": ["5 Boulevard Bas"],
            "city": "Orvé",
            "postalCode": "1000",
            "country": "France",
            "period": {"start": "2001-01-01", "end": "2002-01-01"},
        }
    ]


def test_deduplication_prefers_most_complete_record_then_lowest_values(resources):
    assert resources["spelt-twice"]["gender"] == "male"
    assert resources["conflict"]["name"][0]["family"] == "MMM"


def test_usual_name_is_listed_even_when_equal_to_birth_name(resources):
    assert resources["married"]["name"] == [
        {"use": "official", "family": "TESSEL", "given": ["Ana"]},
        {"use": "usual", "family": "TESSEL", "given": ["Ana"]},
    ]


def test_empty_elements_are_omitted(resources):
    assert list(resources["bare"]) == [
        "resourceType",
        "id",
        "identifier",
        "active",
        "name",
        "gender",
    ]
    assert (resources["bare"]["name"], resources["bare"]["gender"]) == (
        [{"use": "official"}],
        "unknown",
    )
    assert resources["blank-address"]["address"] == [{"use": "home"}]


def test_record_is_active_through_validity_end_date_regardless_of_death_date(resources):
    assert (resources["ended"]["active"], resources["ending"]["active"]) == (
        False,
        True,
    )
    assert resources["ending"]["deceasedDateTime"] == "2020-03-04"


def test_address_deduplication_drops_superseded_open_rows_and_keeps_all_closed_rows(
    resources,
):
    periods = {
        ipp: [row["period"] for row in resources[ipp]["address"]]
        for ipp in ("repeats", "overtaken", "twins")
    }
    assert periods == {
        "repeats": [{"start": "2012-01-01"}],
        "overtaken": [{"start": "2011-01-01", "end": "2012-01-01"}],
        "twins": [{"start": "2010-01-01", "end": "2011-01-01"}] * 2,
    }


def test_addresses_are_sorted_latest_first_and_only_first_is_home(resources):
    addresses = resources["ranking"]["address"]
    lines = [row["line"][0] for row in addresses]
    assert lines == [
        "Open A",
        "Open B",
        "Ends Last",
        "Ends First",
        "Older And Open",
        "Undated",
    ]
    assert [row["use"] for row in addresses] == ["home"] + ["old"] * 5


def test_latest_answer_determines_opt_out_flag(resources):
    opt_out_flags = {
        ipp: objection(resources[ipp])
        for ipp in ("relented", "blanked", "torn", "undated")
    }
    assert opt_out_flags == {
        "relented": False,
        "blanked": None,
        "torn": True,
        "undated": False,
    }


def test_blank_answers_can_be_ignored(spark, data_dir):
    consolidation = build_consolidation(spark, data_dir)
    latest_df = latest_answers(
        consolidation.answers, consolidation.redirects, ignore_nulls=True
    )
    assert to_multiset(latest_df.filter("master_id = 'blanked'")) == to_multiset(
        [("blanked", True, date(2020, 1, 1))]
    )


def test_registry_table_applies_settings_and_overwrites_previous_output(
    spark, data_dir, resources, tmp_path
):
    registry.patient_registry_table(spark, data_dir, tmp_path)
    settings = RegistrySettings(date(2024, 1, 2), "urn:ids", "urn:objection")
    rows = registry.patient_registry_table(
        spark, data_dir, tmp_path, settings
    ).collect()
    rows_by_id = {row.id: row for row in rows}

    assert sorted(row.id for row in rows) == sorted(resources)
    assert rows_by_id["ending"].active is False
    assert (
        rows_by_id["torn"].identifier[0].system,
        rows_by_id["torn"].extension[0].url,
    ) == ("urn:ids", "urn:objection")


def test_output_is_independent_of_row_order_and_file_partitioning(
    spark, awkward_dir, tmp_path
):
    shuffled_tables = {
        name: random.Random(0).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    actual_df = registry.patient_documents(
        spark, write_tables(tmp_path, **shuffled_tables)
    )
    assert to_multiset(actual_df) == to_multiset(
        registry.patient_documents(spark, awkward_dir)
    )
