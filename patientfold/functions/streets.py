"""Street line normalization for the addresses published by the registry."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from patientfold.functions.text import as_column, match_key, title_case_or_null

# Abbreviations expanded in published addresses, keyed by their title-cased form.
STREET_ABBREVIATIONS = {
    "Bd": "Boulevard",
    "Bld": "Boulevard",
    "Av": "Avenue",
    "R.": "Rue",
}

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"


def normalize_street(
    line: Column | str, abbreviations: Mapping[str, str] = STREET_ABBREVIATIONS
) -> Column:
    """Title-case a street line and expand `abbreviations`, leaving everything else unchanged.

    An abbreviation must start at a word boundary, and must also end at one unless it ends in a dot.
    """
    title_cased = expanded = title_case_or_null(line)
    may_have_abbreviation = F.lit(False)
    for abbreviation, expansion in abbreviations.items():
        expanded = F.regexp_replace(
            expanded, _build_abbreviation_pattern(abbreviation), re.escape(expansion)
        )
        may_have_abbreviation |= F.upper(line).contains(abbreviation.upper())
    return F.when(may_have_abbreviation, expanded).otherwise(title_cased)


def normalize_token(token: Column) -> Column:
    """Normalize a token for abbreviation lookup by lowercasing it and removing one trailing dot."""
    return F.regexp_replace(F.lower(token), r"\.\z", "")


def address_match_key(line: Column | str) -> Column:
    """Build a match key from the house number and last street word, robust to abbreviations and added unit numbers."""
    pattern = r"(\d++)\D*?(?<![\p{L}\p{M}])([\p{L}\p{M}]{4,}+)\s*(?:[,\n]| - |\z)"
    house_number, last_word = (
        F.regexp_extract(line, pattern, group) for group in (1, 2)
    )
    return F.concat(
        house_number,
        match_key(F.when(last_word != "", last_word).otherwise(as_column(line))),
    )


def _build_abbreviation_pattern(abbreviation: str) -> str:
    """Build a regex with the literal first, so the more expensive boundary checks run only where it matches."""
    literal = re.escape(abbreviation)
    end_boundary = "" if abbreviation.endswith(".") else f"(?!{_WORD_CHARACTER})"
    return f"{literal}(?<!{_WORD_CHARACTER}{literal}){end_boundary}"
