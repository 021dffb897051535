"""Strict JSON parsing for string columns.

Spark's JSON functions stop after the first value and ignore trailing content. To detect it, the text
is parsed once wrapped in square brackets and once in braces: no trailing content can close both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patientfold.functions.text import title_case

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_string_array(text: Column | str) -> Column:
    """Parse a JSON array into an array of strings. Return null unless the text is exactly one array."""
    parsed = F.from_json(
        _wrap_text('{"value":', text, "}"), "value array<string>", STRICT_JSON_OPTIONS
    )
    return F.when(_is_single_json_value(text), parsed["value"])


def parse_name_array(text: Column | str) -> Column:
    """Parse a JSON array into title-cased, non-blank names, preserving order. Return null if there are none."""
    names = F.array_remove(
        F.transform(
            parse_string_array(text),
            lambda name: F.coalesce(title_case(name), F.lit("")),
        ),
        "",
    )
    return F.nullif(names, F.array().cast("array<string>"))


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON object. Return false for null input."""
    parsed = F.from_json(
        _wrap_text('{"value":', text, ',"complete":true}'),
        "complete boolean",
        STRICT_JSON_OPTIONS,
    )
    is_object = (
        F.rlike(text, F.lit(r"\A\s*\{"))
        & _is_single_json_value(text)
        & parsed["complete"]
    )
    return F.coalesce(is_object, F.lit(False))


def has_empty_value(text: Column | str) -> Column:
    """Check whether well-formed JSON contains a null, "", [] or {} value at any depth."""
    escapes_masked = F.regexp_replace(text, r"\\.", "_")
    strings_masked = F.regexp_replace(escapes_masked, '"[^"]*"', "_")
    return escapes_masked.rlike(r'""(?!\s*:)') | strings_masked.rlike(
        r"[:,\[]\s*(?:null|\[\s*\]|\{\s*\})"
    )


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def get_string_value(value: Column) -> Column:
    """Return the value of a variant that is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _wrap_text(prefix: str, text: Column | str, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def _is_single_json_value(text: Column | str) -> Column:
    return F.json_array_length(_wrap_text("[", text, "]")) == 1
