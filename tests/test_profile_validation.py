"""Validation against the Patient profile. The resources, valid and corrupted, are made up for the test."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from patientfold.operators import profile_validation
from patientfold.operators.profile_validation import validate_resources
from patientfold.plans.publishing import (
    external_profile_validation,
    fhir_profile_validation,
)
from patientfold.sources.literals import create_small_dataframe
from tests.support import to_multiset, run_reference_sql

NOTE_EXTENSION = {"extension": [{"url": "urn:note", "valueString": "as spoken"}]}

COMPLEX_RESOURCE = {
    "id": "a-1.2",
    "meta": {
        "lastUpdated": "2024-01-01T10:00:00.5+01:00",
        "tag": [{"code": "two words"}],
    },
    "text": {
        "status": "generated",
        "div": '<div xmlns="http://www.w3.org/1999/xhtml">Ana</div>',
    },
    "identifier": [
        {"assigner": {"identifier": {"period": {"start": "2020-05-17", "end": "2020"}}}}
    ],
    "name": [{"given": ["Ana", None], "_given": [None, NOTE_EXTENSION]}],
    "birthDate": "1980-05",
    "_birthDate": NOTE_EXTENSION,
    "multipleBirthInteger": 2,
    "telecom": [{"system": "phone", "value": "0", "rank": 1}],
    "address": [
        {
            "period": {
                "start": "2020-01-01T10:00:00+05:00",
                "end": "2020-01-01T06:00:00Z",
            }
        }
    ],
    "extension": [
        {"url": "urn:outer", **NOTE_EXTENSION},
        {"url": "urn:weight", "valueQuantity": {"value": 3.2}},
    ],
    "link": [{"other": {"display": "Ana"}, "type": "replaced-by"}],
}

NESTED_ISSUE = ("link[0].other.identifier.type.coding[0].code", "bad_format")

CASES = [
    (COMPLEX_RESOURCE, []),
    ({"resourceType": "Person"}, [("resourceType", "unknown_code")]),
    ({"id": "a b"}, [("id", "bad_format")]),
    ({"nickname": "x"}, [("nickname", "unknown_element")]),
    ({"name": [{"famly": "x"}]}, [("name[0].famly", "unknown_element")]),
    ({"active": "true", "id": 7}, [("active", "wrong_type"), ("id", "wrong_type")]),
    (
        {"name": ["Ana"], "gender": {"code": "F"}},
        [("gender", "wrong_type"), ("name[0]", "wrong_type")],
    ),
    (
        {"name": {"family": "x"}, "gender": ["male"]},
        [("gender", "wrong_cardinality"), ("name", "wrong_cardinality")],
    ),
    (
        {"name": [], "gender": None},
        [("gender", "empty_element"), ("name", "empty_element")],
    ),
    ({"address": [{"line": ["x", None]}]}, [("address[0].line[1]", "empty_element")]),
    ({"address": [{"city": "x"}, {}]}, [("address[1]", "empty_element")]),
    (
        {
            "link": [
                {
                    "type": "refer",
                    "other": {"identifier": {"type": {"coding": [{"code": " "}]}}},
                }
            ]
        },
        [NESTED_ISSUE],
    ),
    (
        {"name": [{"family": "", "text": " "}]},
        [("name[0].family", "empty_element"), ("name[0].text", "bad_format")],
    ),
    (
        {"gender": "F", "address": [{"use": "main"}]},
        [("address[0].use", "unknown_code"), ("gender", "unknown_code")],
    ),
    ({"birthDate": "1981-02-29"}, [("birthDate", "bad_format")]),
    ({"deceasedDateTime": "2020-01-01T10:00:00"}, [("deceasedDateTime", "bad_format")]),
    ({"multipleBirthInteger": 1.5}, [("multipleBirthInteger", "bad_format")]),
    ({"multipleBirthInteger": 2**31}, [("multipleBirthInteger", "bad_format")]),
    ({"deceasedBoolean": True, "deceasedDateTime": "2020"}, [("", "several_choices")]),
    ({"link": [{"type": "refer"}]}, [("link[0]", "missing_element")]),
    (
        {"address": [{"period": {"start": "2021", "end": "2020-12-31"}}]},
        [("address[0].period", "per-1")],
    ),
    ({"extension": [{"url": "urn:x"}]}, [("extension[0]", "ext-1")]),
    (
        {"extension": [{"url": "urn:x", "valueBoolean": True, **NOTE_EXTENSION}]},
        [("extension[0]", "ext-1")],
    ),
    ({"contact": [{"gender": "male"}]}, [("contact[0]", "pat-1")]),
    (
        {"contact": [{"telecom": [{"value": "0"}]}]},
        [("contact[0].telecom[0]", "cpt-2")],
    ),
    ({"photo": [{"data": "AAAA"}]}, [("photo[0]", "att-1")]),
    (
        {"contained": [{"bogus": None}]},
        [("contained[0]", "missing_element"), ("contained[0]", "unchecked")],
    ),
    (
        {"contained": [{"resourceType": "Organization", "anything": 1}]},
        [("contained[0]", "unchecked")],
    ),
    ({"text": {"status": "empty", "div": "not xhtml"}}, [("text.div", "bad_format")]),
    (
        {
            "text": {
                "status": "empty",
                "div": COMPLEX_RESOURCE["text"]["div"].replace("Ana", "<b>"),
            }
        },
        [("text.div", "unchecked")],
    ),
    (
        {"extension": [{"url": "urn:x", "valueUuid": "nope"}]},
        [("extension[0].valueUuid", "bad_format")],
    ),
    (
        {"extension": [{"url": "urn:x", "valueTiming": {"bogus": 1}}]},
        [("extension[0].valueTiming", "unchecked")],
    ),
    (
        {"extension": [{"url": "urn:x", "valueQuantity": {"bogus": ""}}]},
        [("extension[0].valueQuantity.bogus", "unknown_element")],
    ),
    ('{"id":"a","active":true}', [("", "missing_element")]),
    ('{"resourceType":"Patient"} x', [("", "malformed")]),
    ('{"resourceType":"Patient","id":"a","id":"b"}', [("", "malformed")]),
    (None, [("", "malformed")]),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    texts = [
        json.dumps({"resourceType": "Patient", **doc}) if isinstance(doc, dict) else doc
        for doc, _ in CASES
    ]
    docs_df = create_small_dataframe(
        spark, enumerate(texts), "id int, patient_fhir string"
    )
    return {row.id: row for row in validate_resources(docs_df).collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_reports_each_violation_at_its_path(verdicts, number):
    expected_issues = [
        (f"Patient.{path}".rstrip("."), rule) for path, rule in CASES[number][1]
    ]
    expected_valid = (
        None
        if {rule for _, rule in expected_issues} == {"unchecked"}
        else not expected_issues
    )
    assert (verdicts[number].valid, list(map(tuple, verdicts[number].issues))) == (
        expected_valid,
        expected_issues,
    )


def test_export_violates_profile_only_for_invalid_source_data(
    cluster_like, awkward_dir
):
    rows = fhir_profile_validation(cluster_like, awkward_dir).collect()
    rule_mapping = {"bad_id": "bad_format", "period_reversed": "per-1"}
    violations = run_reference_sql(awkward_dir, "registry_structure_check")

    assert len(rows) == len(run_reference_sql(awkward_dir, "master_records"))
    assert {(row.id, issue.rule) for row in rows for issue in row.issues} == {
        (resource_id, rule_mapping[rule])
        for resource_id, rule, _ in violations
        if rule in rule_mapping
    }


def test_external_lines_with_structural_violations_fail_profile_validation(
    spark, sample_dir
):
    violations = run_reference_sql(sample_dir, "fhir_document_validation")
    invalid_line_ids = {
        row.line_id
        for row in external_profile_validation(spark, sample_dir)
        .filter("NOT valid")
        .collect()
    }
    assert {
        line_id
        for line_id, rule in violations
        if rule not in ("duplicate_id", "bad_id")
    } <= invalid_line_ids
    assert invalid_line_ids <= {line_id for line_id, _ in violations}


TYPICAL_RESOURCE = {
    "id": "a-1",
    "identifier": [
        {"system": "urn:ids", "use": "usual", "type": {"coding": [{"code": "MR"}]}}
    ],
    "name": [{"id": "n", "given": ["Ana", "Zoé"]}],
    "birthDate": "1980-05-17",
    "deceasedBoolean": False,
    "multipleBirthInteger": 2,
    "address": [
        {
            "line": ['"Le Clos" {B}\n1\\2'],
            "period": {"end": "2021-03-31", "start": "2020-01-01"},
        }
    ],
    "contact": [
        {"gender": "male", "telecom": [{"system": "phone", "value": "0", "rank": 1}]}
    ],
    "photo": [{"data": "AAAA", "contentType": "image/png"}],
    "link": [{"other": {"display": "type"}, "type": "refer"}],
    "extension": [
        {"url": "urn:flag", "valueBoolean": True},
        {
            "url": "urn:x",
            "valueRatio": {
                "numerator": {"code": "g", "system": "urn:u"},
                "denominator": {"unit": "d"},
            },
        },
    ],
    "resourceType": "Patient",
}

EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -1,
    1.5,
    2**31,
    [],
    {},
    ["x"],
    {"id": "x"},
    "",
    " ",
    "\n",
    "a\tb",
    "a  b",
    "\b",
    '"',
    "\\",
]
EDGE_CASE_VALUES += [
    "2019",
    "2022",
    "2020-02-29",
    "2021-02-29",
    "2020-04-31",
    "2020-06-01T10:00:00Z",
    'x","use":"old',
]
EXTRA_FIELDS = {
    "id": "x",
    "bogus": 1,
    "valueString": "x",
    "deceasedDateTime": "2020",
    "multipleBirthBoolean": True,
}


def generate_mutations(value):
    """Yield copies of a JSON value, each with one element replaced, removed or added."""
    yield from EDGE_CASE_VALUES
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from (
                [*value[:index], mutation, *value[index + 1 :]]
                for mutation in generate_mutations(item)
            )
    if isinstance(value, dict):
        yield from (
            {key: extra_value, **value}
            for key, extra_value in (EXTRA_FIELDS | NOTE_EXTENSION).items()
        )
        for key, item in value.items():
            yield {
                name: field_value for name, field_value in value.items() if name != key
            }
            yield from (
                {**value, key: mutation} for mutation in generate_mutations(item)
            )


def test_typical_valid_documents_skip_full_traversal(spark):
    large_resource = {**TYPICAL_RESOURCE, "address": TYPICAL_RESOURCE["address"] * 5000}
    texts = [
        json.dumps(doc, ensure_ascii=False, indent=1)
        for doc in (TYPICAL_RESOURCE, large_resource, {**TYPICAL_RESOURCE, "id": "?"})
    ]
    with patch.object(
        profile_validation, "_walk", wraps=profile_validation._walk
    ) as walk_spy:
        result_df = validate_resources(
            create_small_dataframe(
                spark, enumerate(texts), "id int, patient_fhir string"
            )
        )
    assert to_multiset(result_df) == to_multiset(
        [(0, True, []), (1, True, []), (2, False, [("Patient.id", "bad_format")])]
    )
    assert to_multiset(walk_spy.call_args.args[0].select("id")) == to_multiset([(2,)])


def test_fast_path_matches_full_traversal(spark):
    base_text, *texts = (
        json.dumps(doc, ensure_ascii=False)
        for doc in (TYPICAL_RESOURCE, *generate_mutations(TYPICAL_RESOURCE))
    )
    texts += [base_text + suffix for suffix in ("\\n", "\r\n", "{}", ",", "\f")]
    texts += [base_text[:-1] + suffix for suffix in (",}", ',"id":"b"}', "")]
    texts += [
        base_text.replace("Ana", replacement)
        for replacement in ("A\tna", "\\u0001", "\\u0020", "\\x", "\\/")
    ]
    texts += [
        base_text.replace('{"end": "2021', '{"id": "p", "end": "2019'),
        base_text.replace(": 2,", ": 02,"),
    ]
    docs_df = create_small_dataframe(
        spark, enumerate(texts), "id int, patient_fhir string"
    )
    with patch.object(
        profile_validation, "is_provably_valid", return_value=F.lit(False)
    ):
        full_traversal_results = to_multiset(validate_resources(docs_df))
    assert to_multiset(validate_resources(docs_df)) == full_traversal_results
