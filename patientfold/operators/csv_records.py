"""Parsing of CSV records that arrive one per row, such as from an archive or a message queue.

Spark's CSV parser silently repairs bad quoting, so records are validated against a strict pattern instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions.rules import first_matching_rule
from patientfold.functions.text import empty_to_null
from patientfold.sources.extracts import EXTRACT_COLUMNS, PATIENTS

LOADED = "loaded"

# Patient records have a trailing comma, which adds an unnamed field.
_FIELD_COUNTS = {
    name: len(columns) + (name == PATIENTS) for name, columns in EXTRACT_COLUMNS.items()
}

# A field is either fully quoted, with inner quotes doubled, or unquoted.
# Possessive quantifiers prevent backtracking, so long fields are safe.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'


def classify_records(records: DataFrame) -> DataFrame:
    """Add each record's `status` and, for loaded records, its unquoted `fields` with empty values as null."""
    text = F.col("csv_text")
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    parsed_fields = F.when(
        text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, _unquote_field),
    )
    rejection_rules = {
        "unknown_extract": _lookup_by_extract(_FIELD_COUNTS).isNull(),
        "empty": F.expr("csv_text IS NULL OR csv_text = ''"),
        "bad_quoting": F.isnull("fields"),
        "field_count": F.size("fields") != _lookup_by_extract(_FIELD_COUNTS),
        "header": F.expr("get(fields, 0) = 'ipp'"),
    }
    n_columns = _lookup_by_extract(
        {name: len(columns) for name, columns in EXTRACT_COLUMNS.items()}
    )
    return (
        records.withColumn("fields", parsed_fields)
        .withColumn("status", first_matching_rule(rejection_rules, otherwise=LOADED))
        .withColumn(
            "fields", F.when(F.col("status") == LOADED, F.slice("fields", 1, n_columns))
        )
    )


def get_loaded_rows(classified: DataFrame, extract_name: str) -> DataFrame:
    """Return the loaded records of one extract as string columns with the extract's column names."""
    rows = classified.filter(
        (F.col("status") == LOADED) & (F.col("extract_name") == extract_name)
    )
    return rows.selectExpr(
        *(
            f"fields[{index}] AS {column}"
            for index, column in enumerate(EXTRACT_COLUMNS[extract_name])
        )
    )


def get_rejected_rows(classified: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text and rejection reason."""
    return classified.filter(F.col("status") != LOADED).drop("fields")


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))


def _lookup_by_extract(values_by_extract: dict[str, int]) -> Column:
    return F.try_element_at(
        F.create_map(
            *(F.lit(item) for entry in values_by_extract.items() for item in entry)
        ),
        "extract_name",
    )
