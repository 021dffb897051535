"""Schemas and Parquet readers for the four hospital extracts and their supporting tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from patientfold.sources.files import join_path, get_file_count_and_size

PATIENTS = "patients"
LIFE_CYCLE = "identifiants_ipp"
ADDRESSES = "adresses"
ANSWERS = "opposition_recherche"

UPDATES = "extract_updates"
CSV_RECORDS = "raw_csv_records"
EXTERNAL_RESOURCES = "external_resources"
REVIEWS = "identity_reviews"
POSTAL_DIRECTORY = "postal_directory"
STREET_DICTIONARY = "street_abbreviations"

# Columns of each extract. Names and order match the source systems.
EXTRACT_COLUMNS = {
    PATIENTS: (
        "ipp",
        "nom_naissance",
        "nom_usuel",
        "prenoms",
        "date_naissance",
        "sexe",
        "date_deces",
        "date_fin_validite",
    ),
    LIFE_CYCLE: ("ipp", "statut", "ipp_principal", "date_modification"),
    ADDRESSES: (
        "ipp",
        "ligne_adresse",
        "code_postal",
        "ville",
        "pays",
        "type_adresse",
        "date_debut",
        "date_fin",
    ),
    ANSWERS: ("ipp", "opposition", "date_recueil"),
}

DATE_COLUMNS = {
    name: tuple(column for column in columns if column.startswith("date_"))
    for name, columns in EXTRACT_COLUMNS.items()
}

_ALL_EXTRACT_COLUMNS = dict.fromkeys(
    column for columns in EXTRACT_COLUMNS.values() for column in columns
)

SCHEMAS = {
    **{
        name: ", ".join(f"{column} string" for column in columns)
        for name, columns in EXTRACT_COLUMNS.items()
    },
    UPDATES: "message_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, extract_name string, "
    + ", ".join(f"{column} string" for column in _ALL_EXTRACT_COLUMNS),
    CSV_RECORDS: "record_id bigint, extract_name string, csv_text string",
    EXTERNAL_RESOURCES: "line_id bigint, json_text string",
    REVIEWS: "review_id bigint, ipp_a string, ipp_b string, same_person boolean",
    POSTAL_DIRECTORY: "code_postal string, ville string",
    STREET_DICTIONARY: "abbreviation string, full_word string",
}

# UTF-8 with a header. Quoted fields escape quotes by doubling them and may span multiple lines.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
}

# Raw extract DataFrames, keyed by extract name.
Extracts = Mapping[str, DataFrame]

_ROW_GROUP_BYTES = 128 << 20
_MIN_REPARTITION_BYTES = 512 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table `name`, which may be a single file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one of the tables in `SCHEMAS`.

    Set `spread` before expensive per-row transformations to repartition a table that has too few row
    groups to use every core. Large tables keep their scan partitioning.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_if_few_splits(df, path, splittable=True) if spread else df


def read_extract_tables(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> Extracts:
    """Read the four extracts from Parquet; `spread` applies only to the two that are expensive to clean."""
    expensive_extracts = (PATIENTS, ADDRESSES)
    return {
        name: read_table(spark, data_dir, name, spread and name in expensive_extracts)
        for name in EXTRACT_COLUMNS
    }


def repartition_if_few_splits(df: DataFrame, path: str, splittable: bool) -> DataFrame:
    """Repartition `df`, read from `path`, if it has fewer input splits than cores, unless the input is tiny."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = get_file_count_and_size(df.sparkSession, path)
    n_splits = max(n_files, n_bytes // _ROW_GROUP_BYTES) if splittable else n_files
    return (
        df.repartition(n_cores)
        if n_splits < n_cores and n_bytes > _MIN_REPARTITION_BYTES
        else df
    )
