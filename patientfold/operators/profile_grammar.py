"""Fast-path validation that matches raw JSON text against a regex built from the Patient profile.

The check covers every rule, with keys in any order. It rejects all invalid documents and some valid ones,
which then need full validation: those with narratives, contained resources, decimals, element-level
extensions, very deep nesting, Unicode escapes, leap days or ten-digit numbers.
"""

import re
from collections.abc import Iterator
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from patientfold.operators.patient_profile import (
    BINDINGS,
    CHOICES,
    DEPENDENT_FIELD_RULES,
    CONTACT_DETAILS,
    ELEMENTS,
    PRIMITIVES,
    get_type_elements,
    build_inverted_period_sql,
)

# Maximum object nesting depth supported by the regex, including the root Patient.
_MAX_DEPTH = 4

# The patterns for these types contain wildcards that could match past the end of the value.
_UNBOUNDED_TYPES = ("xhtml", "decimal")

_RANGE_LOOKAHEADS = {
    **dict.fromkeys(
        ("date", "dateTime", "instant"), "(?![0-9]{4}-(?:02-(?:29|3)|(?:0[469]|11)-31))"
    ),
    **dict.fromkeys(("integer", "positiveInt", "unsignedInt"), "(?!-?[0-9]{10})"),
}


@cache
def is_provably_valid(document: str) -> Column:
    """Return a non-null boolean column that is true only if the JSON in column `document` conforms to the profile."""
    # Replace escape sequences so that quotes only delimit strings. The placeholders never make an invalid value match.
    unescaped = F.regexp_replace(
        F.regexp_replace(document, r'\\["\\/]', "~"), r"\\[nrt]", "\t"
    )
    matches_profile = unescaped.rlike(
        rf"\A[ \r\n]*+{_build_object_pattern('Patient', _MAX_DEPTH)}[ \r\n]*+\z"
    )
    periods = rf"""regexp_extract_all({document}, r'\{{\s*"(?:start|end)"[^,}}]*+,[^}}]*+', 0)"""
    start, end = (
        rf"""regexp_extract(period, r'"{key}"\s*:\s*"([^"]*)')"""
        for key in ("start", "end")
    )
    periods_ordered = F.expr(
        f"exists({periods}, period -> {build_inverted_period_sql(start, end)}) IS NOT TRUE"
    )
    # JSON parsing rejects what the regex misses: duplicate keys, stray commas and unescaped control characters.
    return F.when(
        matches_profile, F.try_parse_json(document).isNotNull() & periods_ordered
    ).otherwise(False)


def _build_object_pattern(type_name: str, depth: int) -> str:
    members = []
    for name, (element_type, cardinality) in get_type_elements(type_name).items():
        is_supported = element_type != "Extension" or (type_name, name) == (
            "Patient",
            "extension",
        )
        if is_supported and (
            pattern := _build_value_pattern(
                element_type, BINDINGS.get(f"{type_name}.{name}"), depth - 1
            )
        ):
            members.append(
                rf'{name}"\s*+:\s*+'
                + (
                    rf"\[{_build_sequence_pattern(pattern, ']')}"
                    if cardinality == "*"
                    else pattern
                )
            )
    return (
        rf"\{{{''.join(_iter_constraint_lookaheads(type_name, depth))}"
        + _build_sequence_pattern(f'"(?:{"|".join(members)})', "}")
    )


def _build_value_pattern(
    type_name: str, codes: tuple[str, ...] | None, depth: int
) -> str | None:
    """Build the regex for a single value, or return None if the type is unsupported or nested too deeply."""
    if type_name in ELEMENTS:
        return _build_object_pattern(type_name, depth) if depth else None
    if type_name not in PRIMITIVES or type_name in _UNBOUNDED_TYPES:
        return None
    json_type, pattern = PRIMITIVES[type_name]
    bounded_pattern = pattern.replace("[^", r'[^"\\').replace(r"\S", r'[^\s"\\]')
    value_pattern = f"{_RANGE_LOOKAHEADS.get(type_name, '')}(?:{'|'.join(map(re.escape, codes)) if codes else bounded_pattern})"
    return f'"{value_pattern}"' if json_type == "string" else value_pattern


def _build_sequence_pattern(item_pattern: str, closing_bracket: str) -> str:
    """Build the regex for items up to a closing bracket. Possessive quantifiers keep time linear and stack depth constant."""
    return (
        rf"(?:\s*+{item_pattern}\s*+(?:,|(?=\{closing_bracket})))++\{closing_bracket}"
    )


def _iter_constraint_lookaheads(type_name: str, depth: int) -> Iterator[str]:
    """Yield lookaheads that enforce a type's element presence constraints, applied right after the opening brace."""

    def scan_to_key(*names: str) -> str:
        key_pattern = rf'"(?:{"|".join(names)})"\s*+:'
        return f"(?:(?!{key_pattern}){_build_token_pattern(depth - 1)})*+{key_pattern}"

    # Restrict a Period to its bounds so that they are adjacent for extraction. Other objects need more than just an id.
    yield (
        f"(?!{scan_to_key('id')})"
        if type_name == "Period"
        else r'(?!\s*+"id"\s*+:\s*+"[^"]*+"\s*+\})'
    )
    yield from (
        f"(?={scan_to_key(name)})"
        for name, (_, cardinality) in get_type_elements(type_name).items()
        if cardinality == "!"
    )
    for rule_type, dependencies in DEPENDENT_FIELD_RULES.values():
        if rule_type == type_name:
            yield from (
                f"(?!(?={scan_to_key(name)})(?!{scan_to_key(required)}))"
                for name, required in dependencies.items()
            )
    if type_name == "Patient":
        yield from (f"(?!{scan_to_key(*choice) * 2})" for choice in CHOICES)
    if type_name == "Contact":
        yield f"(?={scan_to_key(*CONTACT_DETAILS)})"
    if type_name == "Extension":
        content_pattern = scan_to_key(r"value\w*+", "extension")
        yield f"(?={content_pattern}(?!{content_pattern}))"


def _build_token_pattern(depth: int) -> str:
    """Build a regex matching a string, a complete object of at most `depth` levels, or the text between them."""
    nested_pattern = rf"|\{{{_build_token_pattern(depth - 1)}*+\}}" if depth else ""
    return f'(?:"[^"]*+"|[^"{{}}]++{nested_pattern})'
