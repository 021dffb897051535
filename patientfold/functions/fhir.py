"""Builders for FHIR R4 Patient elements. Elements with no data are null, since FHIR forbids empty elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from patientfold.functions.dates import ISO_FORMAT, format_iso_date, parse_date

# The Patient resource fields populated by the registry, in JSON key order.
PATIENT_FIELDS = {
    "resourceType": "string",
    "id": "string",
    "identifier": "array<struct<system:string,use:string,value:string>>",
    "active": "boolean",
    "name": "array<struct<use:string,family:string,given:array<string>>>",
    "gender": "string",
    "birthDate": "string",
    "deceasedDateTime": "string",
    "address": "array<struct<use:string,line:array<string>,city:string,postalCode:string,country:string,"
    "period:struct<start:string,end:string>>>",
    "extension": "array<struct<url:string,valueBoolean:boolean>>",
}
PATIENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PATIENT_FIELDS.items()
)

# Resource ids and gender values allowed by FHIR.
ID_PATTERN = r"\A[A-Za-z0-9.-]{1,64}\z"
GENDERS = ("male", "female", "other", "unknown")


def build_identifiers(source_ids: Column, master_id: Column, system: str) -> Column:
    """Build `Patient.identifier`, marking the master id as `usual` and all other ids as `old`."""
    return F.transform(
        source_ids,
        lambda source_id: _build_element(
            system=F.lit(system),
            use=F.when(source_id == master_id, "usual").otherwise("old"),
            value=source_id,
        ),
    )


def build_human_names(
    birth_name: Column, usual_name: Column, given_names: Column
) -> Column:
    """Build `Patient.name`: the official name, followed by the usual name if present."""
    family_names = F.concat(F.array(birth_name), F.array_compact(F.array(usual_name)))
    return F.transform(
        family_names,
        lambda family, index: _build_element(
            use=_get_use_by_index(index, "official", "usual"),
            family=family,
            given=given_names,
        ),
    )


def build_postal_addresses(sorted_addresses: Column) -> Column:
    """Build `Patient.address` from cleaned addresses sorted newest first. The first is `home`, the rest are `old`."""

    def build_address(address: Column, index: Column) -> Column:
        period = _build_element(
            start=format_iso_date(address["start_date"]),
            end=format_iso_date(address["end_date"]),
        )
        return _build_element(
            use=_get_use_by_index(index, "home", "old"),
            line=F.when(address["line"].isNotNull(), F.array(address["line"])),
            city=address["city"],
            postalCode=address["postal_code"],
            country=address["country"],
            period=F.when(
                F.coalesce(address["start_date"], address["end_date"]).isNotNull(),
                period,
            ),
        )

    return F.transform(sorted_addresses, build_address)


def build_boolean_extension(url: str, flag: Column) -> Column:
    """Build `Patient.extension` with a single boolean value, or null if the flag is null."""
    return F.when(
        flag.isNotNull(), F.array(_build_element(url=F.lit(url), valueBoolean=flag))
    )


def find_first_by_use(elements: Column | str, use: str) -> Column:
    """Return the first name, address or identifier with the given `use`, or null if there is none."""
    return F.get(F.filter(elements, lambda element: element["use"] == use), 0)


def is_date(text: Column) -> Column:
    """Check whether the text is a valid FHIR date: yyyy, yyyy-MM or yyyy-MM-dd."""
    padded_date = F.when(
        F.length(text).isin(4, 7), F.rpad(text, len(ISO_FORMAT), "-01")
    ).otherwise(text)
    return parse_date(padded_date, [ISO_FORMAT]).isNotNull()


def serialize_resource(resource: Column) -> Column:
    """Serialize a resource as compact, single-line JSON, omitting null fields."""
    return F.to_json(resource, {"ignoreNullFields": "true"})


def _build_element(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _get_use_by_index(index: Column, first_use: str, other_use: str) -> Column:
    return F.when(index == 0, first_use).otherwise(other_use)
