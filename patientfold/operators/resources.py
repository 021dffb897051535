"""Build Patient resources as a typed nested table and as JSON documents."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions import fhir
from patientfold.functions.dates import is_valid_on, format_iso_date
from patientfold.settings import RegistrySettings


def enrich_master_records(
    masters: DataFrame, address_histories: DataFrame, latest_answers: DataFrame
) -> DataFrame:
    """Left join `addresses` and `opted_out` onto each master record, leaving them null where there is no match.

    All three inputs are already aggregated to one row per master id, so the joins neither fan out
    nor need an extra shuffle. Addresses and answers with no matching master record are dropped.
    """
    answers = latest_answers.select("master_id", "opted_out")
    return masters.join(address_histories, "master_id", "left").join(
        answers, "master_id", "left"
    )


@cache
def resource_columns(settings: RegistrySettings) -> tuple[Column, ...]:
    """Return the Patient resource columns to select from the output of `enrich_master_records`."""
    fields = {
        "resourceType": F.lit("Patient"),
        "id": F.col("master_id"),
        "identifier": fhir.build_identifiers(
            F.col("source_ids"), F.col("master_id"), settings.identifier_system
        ),
        "active": is_valid_on(F.col("valid_until"), settings.run_date),
        "name": fhir.build_human_names(
            F.col("birth_name"), F.col("usual_name"), F.col("given_names")
        ),
        "gender": F.col("gender"),
        "birthDate": format_iso_date(F.col("birth_date")),
        "deceasedDateTime": format_iso_date(F.col("death_date")),
        "address": fhir.build_postal_addresses(F.col("addresses")),
        "extension": fhir.build_boolean_extension(
            settings.opt_out_url, F.col("opted_out")
        ),
    }
    return tuple(fields[name].alias(name) for name in fhir.PATIENT_FIELDS)


def document_column(settings: RegistrySettings) -> Column:
    """Return a `patient_fhir` column that serializes each `enrich_master_records` row as a JSON Patient resource."""
    return fhir.serialize_resource(F.struct(*resource_columns(settings))).alias(
        "patient_fhir"
    )
