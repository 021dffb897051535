"""Random tables sampled from a few edge-case values to produce frequent ties, cycles, forks and conflicts.

All people, places and malformed strings are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

CATCH_ALL_ID = "999999999"

VALID_DATES = [
    "2019-12-31",
    "2020-01-01",
    "02/01/2020",
    "2020/02/29",
    "15-06-2021",
    "2023-12-31",
    "2024-01-01",
]
VALID_DATES += ["2024-12-31", "2025-01-01", "9999-12-31", "1500-03-01"]
INVALID_DATES = [
    None,
    "",
    " ",
    "2021-02-29",
    " 2020-01-01",
    "2020-01-01\n",
    "1/2/2020",
    "2020-01/01",
    "0000-00-00",
]
BIRTH_DATES = [
    "1980-05-17",
    "17/05/1980",
    "1980-05-18",
    "1981-05-17",
    "1900-01-01",
    "1899-12-31",
    "2031-01-01",
    None,
    "?",
]
FHIR_BIRTH_DATES = ["1980-05-17"] * 4 + [
    "1980-05-18",
    "1980",
    "1980-05",
    "1980-13",
    "1981-02-29",
    "17/05/1980",
]
FAMILY_NAMES = [
    "Tessel",
    " TESSEL ",
    "tèssel",
    "Tesel",
    "Tassol",
    "d'Évrac",
    "DEVRAC",
    "Œrlo",
    "Зорук",
    "--",
    "  ",
    None,
]
GIVEN_NAMES = [
    json.dumps(names)
    for names in (["Ana"], ["ana", "Zoë"], [" ANA\xa0"], ["Anna"], ["jean-luc"])
]
MALFORMED_GIVEN_NAMES = [
    '[null," "]',
    "[]",
    '["Ana"',
    '["Ana"] x',
    "['Ana']",
    '"Ana"',
    '{"a":"Ana"}',
    '[7,"Ana"]',
    None,
]
STREET_LINES = ["1 bd Haut", "1 BOULEVARD HAUT"] * 5
STREET_LINES += [
    "2 av. R. Bas",
    "r.x",
    '3 "ru" du\tPuits, bat 4\\5',
    "4b ter imp.\nSt Z",
    " ",
    None,
]
CITIES = ["Orvé"] * 9 + [
    "ORVE ",
    "Orvée",
    "saint-ul",
    "Saint Ull",
    "Lointaine-sur-Ombe",
    "Lointane sur Omb",
]
CITIES += ["12", " ", None]
ANSWERS = [
    "O",
    "oui ",
    "Opposé",
    "OPPOSE",
    "N",
    "non",
    "0",
    "non opposé",
    "oui\t",
    " ",
    None,
]
STATUSES = ["DEPRECIE", "déprécié", " Dèprecie ", "ACTIF", "actif", "DEPRECIEE", None]
CSV_FIELDS = ["001", "ipp", "", " a ", '""', '"x,""y""\n"', "b\\"] * 10 + [
    '"cut',
    'a"b',
    '"a"b',
    "a\r",
    "a;b",
]
CSV_COLUMN_COUNTS = {
    "patients": 9,
    "identifiants_ipp": 4,
    "adresses": 8,
    "opposition_recherche": 3,
    "unknown": 3,
}
TOWNS = [
    ("01000", "Orvé"),
    ("01000", "Saint-Ul"),
    ("02000", "Saint-Ul"),
    ("02000", "Orvéa"),
]
TOWNS += [("03000", "Lointaine-sur-Ombe"), ("04000", "-")]
ABBREVIATIONS = {"bd": "Boulevard", "r": "Rue", "av": "R"}


class RandomRowGenerator(random.Random):
    """Seeded generator of random rows for each table."""

    def __init__(self, seed, n_ids):
        super().__init__(seed)
        self.n_ids = n_ids
        self.extracts = {
            "patients": self.patient,
            "identifiants_ipp": self.status,
            "adresses": self.address,
            "opposition_recherche": self.answer,
        }

    def some_id(self, catch_all_rate=0.02, among=1.0):
        if self.random() < catch_all_rate:
            return CATCH_ALL_ID
        patient_id = f"{self.randrange(int(self.n_ids * among)):09d}"
        return self.choice(
            [patient_id] * 20 + [f" {patient_id} ", f"{patient_id}\t", "  ", None]
        )

    def day(self, invalid_rate=0.2):
        return self.choice(
            INVALID_DATES if self.random() < invalid_rate else VALID_DATES
        )

    def patient(self):
        return {
            "ipp": self.some_id(),
            "nom_naissance": self.choice(FAMILY_NAMES),
            "nom_usuel": self.choice([None] * 20 + FAMILY_NAMES),
            "prenoms": self.choice(GIVEN_NAMES * 5 + MALFORMED_GIVEN_NAMES),
            "date_naissance": self.choice(BIRTH_DATES),
            "sexe": self.choice(["M", "1", " f", "Femme", "I", None]),
            "date_deces": self.day(0.85),
            "date_fin_validite": self.day(0.6),
        }

    def status(self):
        return {
            "ipp": self.some_id(0, among=0.5),
            "statut": self.choice(STATUSES),
            "ipp_principal": self.some_id(0.15, among=self.choice([0.1, 0.5, 1.15])),
            "date_modification": self.day(),
        }

    def address(self):
        return {
            "ipp": self.some_id(0.33, among=1.15),
            "ligne_adresse": self.choice(STREET_LINES),
            "code_postal": self.choice(
                ["01000"] * 8
                + [" 01000", "02000", "03000", "99999", "1000", "AB1", " ", None]
            ),
            "ville": self.choice(CITIES),
            "pays": self.choice(["France", " FRANCE", "Suisse", " ", None]),
            "type_adresse": self.choice(["actuelle", " Ancienne", None]),
            "date_debut": self.day(),
            "date_fin": self.day(0.5),
        }

    def answer(self):
        return {
            "ipp": self.some_id(0.33, among=1.15),
            "opposition": self.choice(ANSWERS),
            "date_recueil": self.day(),
        }

    def message(self, message_id):
        """Generate a message near the Paris DST gap on 31 March 2024, also populating the other extracts' columns."""
        name = self.choice([*self.extracts] * 5 + ["sejours", "Patients"])
        sent_at = datetime(2024, 3, 30) + timedelta(
            hours=2 * self.randrange(18), microseconds=self.choice([0, 0, 1])
        )
        received_at = sent_at + timedelta(hours=self.choice([0, 0, 1, 1, 2, 30]))
        all_fields = {
            column: value
            for make_row in self.extracts.values()
            for column, value in make_row().items()
        }
        extract_fields = self.extracts.get(name, dict)()
        return {
            **all_fields,
            **extract_fields,
            "message_id": message_id,
            "extract_name": name,
            "sent_at": sent_at,
            "received_at": received_at,
        }

    def csv_record(self, record_id):
        name = self.choice(list(CSV_COLUMN_COUNTS))
        text = ",".join(
            self.choices(
                CSV_FIELDS, k=CSV_COLUMN_COUNTS[name] + self.choice([0, 0, 0, 1, -1])
            )
        )
        return {
            "record_id": record_id,
            "extract_name": name,
            "csv_text": self.choice([text] * 18 + ["", None]),
        }

    def resource(self, line_id):
        choice = self.choice
        period = {
            "start": choice(["2020-01-01", "2021"]),
            "end": choice(["2020-01-01", "2020-06", "2022-01-01"]),
        }
        fields = {
            "resourceType": choice(["Patient"] * 9 + ["patient", None]),
            "id": choice([f"E-{self.randrange(150)}"] * 12 + ["", "a b", "x" * 65, 7]),
            "identifier": choice(
                [[], [{"value": "1"}], [{"value": "1"}, {"value": 'null, {} and ""'}]]
            ),
            "name": [
                {
                    "use": use,
                    "family": choice(FAMILY_NAMES[:9]),
                    "given": [choice(["Ana", "Anna"]), "Z"],
                }
                for use in self.choices(["usual", "official"], k=2)
            ],
            "gender": choice(["female", "other", "F", None]),
            "birthDate": choice(FHIR_BIRTH_DATES),
            "address": [
                {
                    "use": choice(["home", "old"]),
                    "city": choice(["Orvé", "Ul"]),
                    "period": period,
                }
            ],
            "extension": [
                {
                    "url": choice(["a/opposition", "a/opposition2"]),
                    "valueBoolean": choice([True, False]),
                }
            ],
            "other": choice(
                [1, 2, "a\\", {"": 1}, [[{"deep": [choice([None, "", [], {}])]}]]]
            ),
        }
        text = json.dumps(
            {
                key: fields[key]
                for key in self.sample(sorted(fields), choice([9, 9, 9, 8, 5]))
            }
        )
        malformed = [
            text[:-1],
            f"{text}}}",
            f"{text} x",
            f"[{text}]",
            f"{text},{text}",
            text.replace('"', "'"),
        ]
        return {
            "line_id": line_id,
            "json_text": choice(
                [text] * 40 + [f" {text} ", *malformed, "{}", "", None]
            ),
        }

    def review(self, review_id):
        ids = {"ipp_a": self.some_id() or "", "ipp_b": self.some_id() or ""}
        return {
            "review_id": review_id,
            **ids,
            "same_person": self.choice([False, False, False, True, None]),
        }

    def with_copies(self, rows):
        return rows + self.sample(rows, len(rows) // 8)


def generate_edge_case_tables(seed, n_ids=150):
    """Generate rows for every table, keyed by name. About a third of addresses and answers use the catch-all id."""
    generator = RandomRowGenerator(seed, n_ids)
    rows_per_id = {
        "patients": 2,
        "identifiants_ipp": 1,
        "adresses": 5,
        "opposition_recherche": 3,
    }
    return {
        **{
            name: generator.with_copies(
                [generator.extracts[name]() for _ in range(n_rows * n_ids)]
            )
            for name, n_rows in rows_per_id.items()
        },
        "extract_updates": generator.with_copies(
            [generator.message(i) for i in range(2 * n_ids)]
        ),
        "raw_csv_records": [generator.csv_record(i) for i in range(300)],
        "external_resources": [generator.resource(i) for i in range(300)],
        "identity_reviews": [generator.review(i) for i in range(20 * n_ids)],
        "postal_directory": [
            {"code_postal": code, "ville": town} for code, town in TOWNS
        ],
        "street_abbreviations": [
            {"abbreviation": short, "full_word": full}
            for short, full in ABBREVIATIONS.items()
        ],
    }
