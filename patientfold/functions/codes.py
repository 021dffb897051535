"""Code mappings and parsers for coded fields in the source extracts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from patientfold.functions.text import fold_accents

CodeMapping = Mapping[str, Sequence[str]] | Mapping[bool, Sequence[str]]

# Accepted source codes for each gender, in lowercase.
GENDER_CODES = {
    "male": ("m", "1", "homme", "male", "h"),
    "female": ("f", "2", "femme", "female"),
}
UNKNOWN_GENDER = "unknown"

# Accepted source codes for each flag value, in lowercase without accents. True means the patient opted out.
OPT_OUT_CODES = {
    True: ("o", "oui", "true", "1", "oppose"),
    False: ("n", "non", "false", "0"),
}

# Lifecycle statuses of a patient id.
ACTIVE = "ACTIF"
DEPRECATED = "DEPRECIE"

HOME_COUNTRY = "France"


def decode(code: Column, code_mapping: CodeMapping) -> Column:
    """Map `code` to its canonical value, or null if it is not in the mapping."""
    entries = (
        F.lit(item)
        for value, raw_codes in code_mapping.items()
        for raw in raw_codes
        for item in (raw, value)
    )
    return F.try_element_at(F.create_map(*entries), code)


def parse_gender(
    code: Column | str, code_mapping: CodeMapping = GENDER_CODES
) -> Column:
    """Parse a gender code to `male`, `female` or null, ignoring case and surrounding spaces."""
    return decode(F.lower(F.trim(code)), code_mapping)


def to_fhir_gender(
    code: Column | str, code_mapping: CodeMapping = GENDER_CODES
) -> Column:
    """Return the FHIR gender: `male`, `female`, or `unknown` for a missing or unrecognized code."""
    return F.coalesce(parse_gender(code, code_mapping), F.lit(UNKNOWN_GENDER))


def parse_opt_out_flag(
    code: Column | str, code_mapping: CodeMapping = OPT_OUT_CODES
) -> Column:
    """Parse a research opt-out code: true if opted out, false if not, null if blank or unrecognized."""
    return decode(F.lower(fold_accents(F.trim(code))), code_mapping)


def parse_id_status(status: Column | str) -> Column:
    """Parse an id status to `ACTIVE`, `DEPRECATED` or null, ignoring case, accents and surrounding spaces."""
    return decode(
        F.upper(fold_accents(F.trim(status))),
        {ACTIVE: [ACTIVE], DEPRECATED: [DEPRECATED]},
    )


def is_domestic(country: Column) -> Column:
    """Check whether a cleaned country is `HOME_COUNTRY`. A null country is treated as domestic."""
    return country.isNull() | (country == HOME_COUNTRY)


def is_domestic_postcode(postal_code: Column) -> Column:
    """Check whether the postcode is exactly five ASCII digits. Return null for null input."""
    return postal_code.rlike(r"\A[0-9]{5}\z")
