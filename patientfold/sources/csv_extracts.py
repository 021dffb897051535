"""Read a CSV delivery of the four extracts: UTF-8 with a header, doubled quotes, and LF or CRLF line endings.

Each extract is `<name>.csv`, either a file or a directory of files. Columns are resolved from each file's
header, so files in the same extract may order their columns differently or include extra columns.
"""

import csv
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patientfold.sources.extracts import (
    CSV_OPTIONS,
    EXTRACT_COLUMNS,
    Extracts,
    repartition_if_few_splits,
)
from patientfold.sources.files import join_path, exists
from patientfold.sources.scratch import run_concurrently, materialize_and_count

# Set this escape character explicitly; otherwise the parser defaults to NUL and drops NULs from quoted values.
_READ_OPTIONS = {**CSV_OPTIONS, "charToEscapeQuoteEscaping": '"'}


class DeliveryError(ValueError):
    """Raised when a delivery is missing an extract or contains a file with a missing or invalid header."""


def read_csv_extracts(
    spark: SparkSession,
    input_dir: str,
    multi_line: bool = True,
    names: Sequence[str] = tuple(EXTRACT_COLUMNS),
) -> Extracts:
    """Validate each file's header and return the extracts as all-string DataFrames, or raise `DeliveryError`.

    Empty values become null; all others are preserved, including CRLF inside quotes. Multiline CSV
    files are not splittable, so deliver large extracts as multiple files, or pass
    `multi_line=False` if no field contains a line break.
    """
    paths = {name: join_path(input_dir, f"{name}.csv") for name in names}
    for name, path in paths.items():
        if not exists(spark, path):
            raise DeliveryError(f"The extract {name} is missing: there is no {path}")
    layouts = _detect_layouts(
        {name: spark.read.text(path, lineSep="\n") for name, path in paths.items()}
    )

    def read_with_layout(name: str, layout: Row) -> DataFrame:
        columns = _resolve_column_names(name, layout)
        line_sep = (
            "\r\n" if layout.quotes_last_cr and layout.header.endswith("\r") else "\n"
        )
        reader = spark.read.options(**_READ_OPTIONS).schema(
            ", ".join(f"{column} string" for column in columns)
        )
        df = reader.csv(paths[name], multiLine=multi_line, lineSep=line_sep)
        if len(layouts[name]) > 1:
            df = df.filter(F.col("_metadata.file_path").isin(layout.files))
        return (df if layout.quotes_last_cr else _strip_trailing_cr(df)).select(
            *EXTRACT_COLUMNS[name]
        )

    extracts = {
        name: reduce(
            DataFrame.union,
            (read_with_layout(name, layout) for layout in layouts[name]),
        )
        for name in names
    }
    return {
        name: repartition_if_few_splits(df, paths[name], splittable=not multi_line)
        for name, df in extracts.items()
    }


def materialize_extracts(extracts: Extracts) -> tuple[Extracts, dict[str, int]]:
    """Materialize the extracts to avoid reparsing the CSV. Return the scratch tables and their row counts."""
    materialized = run_concurrently(
        {
            name: partial(materialize_and_count, df, name, "true")
            for name, df in extracts.items()
        }
    )
    return {name: df for name, (df, _) in materialized.items()}, {
        name: n_rows for name, (_, (n_rows,)) in materialized.items()
    }


def _strip_trailing_cr(df: DataFrame) -> DataFrame:
    """Strip the trailing CR left by splitting CRLF records on LF, and drop blank lines.

    The parser's automatic line ending detection is avoided because it also rewrites line endings inside quotes.
    """
    first_column, *other_columns = df.columns
    records = df.filter(
        F.coalesce(*other_columns).isNotNull() | ~F.col(first_column).eqNullSafe("\r")
    )
    return records.withColumn(
        other_columns[-1],
        F.nullif(F.regexp_replace(other_columns[-1], r"\r\z", ""), F.lit("")),
    )


def _detect_layouts(lines_by_extract: dict[str, DataFrame]) -> dict[str, list[Row]]:
    """Group each extract's `files` by `header`. Only lines containing the id column name are shuffled.

    If `quotes_last_cr` is set, a trailing CR may be part of a value, so all records must use the header's line ending.
    """
    line = F.col("value")
    indexed_lines = (
        df.select(
            F.lit(name).alias("extract_name"),
            "_metadata.file_path",
            F.when(line.contains("ipp") & line.rlike(r'(^\W*|,"?)ipp"?(,|$)'), line)
            .otherwise("")
            .alias("line"),
            F.expr(
                "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place"
            ),
            (line.endswith('\r"') | line.endswith('\r"\r')).alias("quotes_last_cr"),
        )
        for name, df in lines_by_extract.items()
    )
    has_quoted_trailing_cr = F.bool_or("quotes_last_cr").alias("quotes_last_cr")
    layout_rows = (
        reduce(DataFrame.union, indexed_lines)
        .groupBy("extract_name", "file_path", "line")
        .agg(F.expr("min(place) AS place"), has_quoted_trailing_cr)
        .groupBy("extract_name", "file_path")
        .agg(F.expr("min_by(line, place) AS header"), has_quoted_trailing_cr)
        .groupBy("extract_name", "header", "quotes_last_cr")
        .agg(F.expr("sort_array(collect_list(file_path)) AS files"))
        .collect()
    )
    layouts = {
        name: [layout for layout in layout_rows if layout.extract_name == name]
        for name in lines_by_extract
    }
    for name, df in lines_by_extract.items():
        files_with_header = {
            _file_name(file) for layout in layouts[name] for file in layout.files
        }
        if empty_files := sorted(
            file
            for file in df.inputFiles()
            if _file_name(file) not in files_with_header
        ):
            raise DeliveryError(f"{empty_files[0]} has no header")
        if not files_with_header:
            raise DeliveryError(f"The extract {name} has no files")
    return layouts


def _resolve_column_names(name: str, layout: Row) -> list[str]:
    header = next(csv.reader(layout.header.removeprefix("\ufeff").splitlines()), [])
    if invalid_columns := [
        column for column in EXTRACT_COLUMNS[name] if header.count(column) != 1
    ]:
        raise DeliveryError(
            f"The header of {layout.files[0]} does not name {', '.join(invalid_columns)} exactly once"
        )
    return [
        column if column in EXTRACT_COLUMNS[name] else f"other_{index}"
        for index, column in enumerate(header)
    ]


def _file_name(path: str) -> str:
    return path.rpartition("/")[2]
