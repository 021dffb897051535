"""Date parsing and formatting for the source extracts."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from patientfold.functions.text import as_column, trim_to_null

# Date formats used by the source systems. None of them is month-first.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "dd-MM-yyyy")
ISO_FORMAT = "yyyy-MM-dd"

# Sentinel epoch day, later than 9999-12-31, used as the end of an open-ended period.
OPEN_END_EPOCH_DAY = 10_000_000

_FIELD_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_date(text: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid date that exactly matches one of `formats`. Return null otherwise, including for padded text.

    A format is any ordering of yyyy, MM and dd with fixed separators. The format is selected by regex,
    which is several times cheaper than trying each parser in turn.
    """
    return F.coalesce(
        *(
            F.when(_matches_format(text, fmt), _reorder_to_iso(text, fmt))
            for fmt in formats
        )
    ).try_cast("date")


def detect_date_format(
    text: Column | str, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return the first of `formats` whose pattern matches the text, even if the date itself is invalid."""
    return F.coalesce(*(F.when(_matches_format(text, fmt), fmt) for fmt in formats))


def is_invalid_date(text: Column | str) -> Column:
    """Check whether the text is non-empty after trimming spaces but cannot be parsed as a date."""
    return trim_to_null(text).isNotNull() & parse_date(text).isNull()


def format_iso_date(date_col: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return date_col.cast("string")


def is_valid_on(valid_until: Column, run_date: date) -> Column:
    """Check whether a record is still valid: `valid_until` is null, or is on or after the run date."""
    return valid_until.isNull() | (valid_until >= F.lit(run_date))


def to_end_epoch_day(end_date: Column | str) -> Column:
    """Convert an end date to days since the Unix epoch, using `OPEN_END_EPOCH_DAY` for an open-ended period."""
    return F.coalesce(F.unix_date(end_date), F.lit(OPEN_END_EPOCH_DAY))


def _matches_format(text: Column | str, fmt: str) -> Column:
    if any(fmt.count(field) != 1 for field in _FIELD_PATTERNS):
        raise ValueError(
            f"The date format {fmt!r} must hold each of yyyy, MM and dd exactly once"
        )
    pattern = re.sub(
        "yyyy|MM|dd", lambda match: _FIELD_PATTERNS[match[0]], re.escape(fmt)
    )
    return F.rlike(text, F.lit(rf"\A{pattern}\z"))


def _reorder_to_iso(text: Column | str, fmt: str) -> Column:
    if fmt == ISO_FORMAT:
        return as_column(text)
    return F.concat_ws(
        "-",
        *(
            F.substring(text, fmt.index(field) + 1, len(field))
            for field in _FIELD_PATTERNS
        ),
    )
