"""Cleaning of raw extract rows into typed rows with English column names.

The column expressions are cached per process because they are the same in every job, and each one
takes several JVM calls to build.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions.codes import (
    DEPRECATED,
    to_fhir_gender,
    parse_id_status,
    parse_opt_out_flag,
)
from patientfold.functions.dates import parse_date
from patientfold.functions.json_text import parse_name_array
from patientfold.functions.streets import normalize_street
from patientfold.functions.text import title_case_or_null, trim_to_null

IDENTITY_SCHEMA = (
    "birth_name string, usual_name string, given_names array<string>, birth_date date, gender string, "
    "death_date date, valid_until date"
)
ADDRESS_SCHEMA = "line string, postal_code string, city string, country string, start_date date, end_date date"
ANSWER_SCHEMA = "opted_out boolean, recorded_on date"

IDENTITY_COLUMNS = tuple(IDENTITY_SCHEMA.split()[::2])
ADDRESS_COLUMNS = tuple(ADDRESS_SCHEMA.split()[::2])
ANSWER_COLUMNS = tuple(ANSWER_SCHEMA.split()[::2])


@cache
def source_id() -> Column:
    """Return the patient id of a raw row: the trimmed `ipp`, or null if blank. Leading zeros are preserved."""
    return trim_to_null("ipp").alias("source_id")


def clean_identities(raw: DataFrame, *keep: Column | str) -> DataFrame:
    """Clean each row of the patient extract and append the `keep` columns."""
    return raw.select(source_id(), *identity_columns().values(), *keep)


def clean_addresses(raw: DataFrame, *keep: Column | str) -> DataFrame:
    """Clean each row of the address extract and append the `keep` columns."""
    return raw.select(source_id(), *address_columns().values(), *keep)


def clean_answers(raw: DataFrame, *keep: Column | str) -> DataFrame:
    """Clean each research consent answer and append the `keep` columns."""
    return raw.select(source_id(), *answer_columns().values(), *keep)


def clean_life_cycle(raw: DataFrame, *keep: Column | str) -> DataFrame:
    """Clean each row of the id life cycle extract and append the `keep` columns."""
    return raw.select(source_id(), *life_cycle_columns().values(), *keep)


@cache
def identity_columns() -> Mapping[str, Column]:
    """Return columns for uppercase family names, title-case given names, parsed dates and the FHIR gender."""
    return _alias_columns(
        birth_name=F.upper(trim_to_null("nom_naissance")),
        usual_name=F.upper(trim_to_null("nom_usuel")),
        given_names=parse_name_array("prenoms"),
        birth_date=parse_date("date_naissance"),
        gender=to_fhir_gender("sexe"),
        death_date=parse_date("date_deces"),
        valid_until=parse_date("date_fin_validite"),
    )


@cache
def address_columns() -> Mapping[str, Column]:
    """Return address columns with title-case text and parsed dates.

    Invalid and foreign postcodes are preserved. A null end date means an open period.
    """
    return _alias_columns(
        line=normalize_street("ligne_adresse"),
        postal_code=trim_to_null("code_postal"),
        city=title_case_or_null("ville"),
        country=title_case_or_null("pays"),
        start_date=parse_date("date_debut"),
        end_date=parse_date("date_fin"),
    )


@cache
def answer_columns() -> Mapping[str, Column]:
    """Return columns for the nullable opt-out flag and the date it was recorded."""
    return _alias_columns(
        opted_out=parse_opt_out_flag("opposition"),
        recorded_on=parse_date("date_recueil"),
    )


@cache
def life_cycle_columns() -> Mapping[str, Column]:
    """Return columns for the status, the target id (set only on deprecated rows) and the modification date."""
    status = parse_id_status("statut")
    return _alias_columns(
        status=status,
        target_id=F.when(status == DEPRECATED, trim_to_null("ipp_principal")),
        modified_on=parse_date("date_modification"),
    )


def _alias_columns(**columns: Column) -> Mapping[str, Column]:
    return {name: column.alias(name) for name, column in columns.items()}
