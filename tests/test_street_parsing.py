"""Test street line parsing on known cases and on lines generated from known components. All addresses are synthetic."""

import random

import pytest

from patientfold.operators.street_lines import parse_lines
from patientfold.plans.addresses import street_address_parsing
from patientfold.sources.extracts import STREET_DICTIONARY, read_table
from patientfold.sources.literals import create_small_dataframe

EXPECTED_PARSES = {
    "12 rue du Puits": ("12", "Rue", "Du Puits", None),
    " 12 BIS, AV. DU GAL ORVÉ": ("12 Bis", "Avenue", "Du Général Orvé", None),
    "4b r.st ul": ("4B", "Rue", "Saint Ul", None),
    "12rue Haute": ("12", "Rue", "Haute", None),
    "3 rue R. Ulm": ("3", "Rue", "R. Ulm", None),
    "3 rue de la Porte Dorée": ("3", "Rue", "De La Porte Dorée", None),
    "rue du 8 mai 1945": (None, "Rue", "Du 8 Mai 1945", None),
    "rue Haute 12": ("12", "Rue", "Haute", None),
    "rue Haute, 12 ter, appt 7": ("12 Ter", "Rue", "Haute", "Appartement 7"),
    "appt 7 rue Haute": (None, "Rue", "Haute", "Appartement 7"),
    "12, bât. A, quai Bas": ("12", "Quai", "Bas", "Bâtiment A"),
    'Rés. "Les Ifs", 15 bd Haut\nbat 4\\5': (
        "15",
        "Boulevard",
        "Haut",
        'Résidence "Les Ifs", Bâtiment 4\\5',
    ),
    "5 place Ulm - sonner deux fois": ("5", "Place", "Ulm", "Sonner Deux Fois"),
    "21 Ivo Tessel avenue": ("21", "Avenue", "Ivo Tessel", None),
    "7 bvd Haut": ("7", "Boulevard", "Haut", None),
    "7 aveneu Ulm": ("7", "Avenue", "Ulm", None),
    "7 ure Ulm": ("7", "Rue", "Ulm", None),
    "mpasse Ulm": (None, "Impasse", "Ulm", None),
    "8 Grands Prés": ("8", None, "Grands Prés", None),
    "chez Tessel": (None, None, None, "Chez Tessel"),
    "1 rue " + "très " * 5000 + "longue": ("1", "Rue", "Très " * 5000 + "Longue", None),
    " \t": (None, None, None, None),
}


def generate_street_lines():
    rng = random.Random(4)
    type_variants = {
        "Rue": "r. ru",
        "Avenue": "av avn avenu",
        "Boulevard": "bd boulvard",
        "Chemin": "chm chemni",
    }
    type_variants["Allée"] = "allee"
    expected_by_line = {}
    for _ in range(500):
        house_number = f"{rng.randint(1, 300)}{rng.choice(['', '', 'B', ' Bis'])}"
        street_type = rng.choice(list(type_variants))
        street_name = rng.choice(
            ["Du Puits", "Ivo Tessel", "De La Gare", "Des Trois Ifs"]
        )
        raw_type = rng.choice([street_type, *type_variants[street_type].split()])
        complement = rng.choice([None, "Appartement 3", "Bâtiment C"])
        parts = [
            rng.choice(
                [
                    f"{house_number} {raw_type} {street_name}",
                    f"{raw_type} {street_name} {house_number}",
                ]
            ),
            complement,
        ]
        expected_by_line[", ".join(filter(None, rng.sample(parts, 2))).lower()] = (
            house_number,
            street_type,
            street_name,
            complement,
        )
    return expected_by_line


@pytest.fixture(scope="module")
def parsed(spark, sample_dir):
    lines_df = create_small_dataframe(
        spark,
        [(line, 1) for line in {**EXPECTED_PARSES, **generate_street_lines()}],
        "raw_line string, n_rows bigint",
    )
    rows = parse_lines(
        lines_df, read_table(spark, sample_dir, STREET_DICTIONARY)
    ).collect()
    return {row.raw_line: row for row in rows}


@pytest.mark.parametrize("line", EXPECTED_PARSES, ids=lambda line: line[:30])
def test_parses_known_lines(parsed, line):
    assert parsed[line][1:5] == EXPECTED_PARSES[line]


def test_type_guessed_is_set_only_for_spellings_not_in_dictionary(parsed):
    guessed_lines = {line for line in EXPECTED_PARSES if parsed[line].type_guessed}
    assert guessed_lines == {"7 bvd Haut", "7 aveneu Ulm", "7 ure Ulm", "mpasse Ulm"}


def test_parses_generated_lines_into_original_components(parsed):
    assert {
        line: parsed[line][1:5] for line in generate_street_lines()
    } == generate_street_lines()


def test_extracts_street_type_and_name_from_over_99_percent_of_sample_lines(
    spark, sample_dir
):
    parsed_df = street_address_parsing(spark, sample_dir).filter("trim(raw_line) != ''")
    assert (
        parsed_df.selectExpr(
            "avg(int(street_type IS NOT NULL AND street_name IS NOT NULL))"
        ).first()[0]
        > 0.99
    )
