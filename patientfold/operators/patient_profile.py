"""FHIR R4 definitions of the Patient resource and its data types."""

import re

from patientfold.functions.fhir import GENDERS

# The elements of each type as "name: type". A "*" suffix marks a list and "!" marks a required element.
ELEMENTS = {
    "Patient": """resourceType: code!, id: id, meta: Meta, implicitRules: uri, language: code, text: Narrative,
        contained: Resource*, modifierExtension: Extension*, identifier: Identifier*, active: boolean,
        name: HumanName*, telecom: ContactPoint*, gender: code, birthDate: date, deceasedBoolean: boolean,
        deceasedDateTime: dateTime, address: Address*, maritalStatus: CodeableConcept,
        multipleBirthBoolean: boolean, multipleBirthInteger: integer, photo: Attachment*, contact: Contact*,
        communication: Communication*, generalPractitioner: Reference*, managingOrganization: Reference,
        link: Link*""",
    "Contact": """modifierExtension: Extension*, relationship: CodeableConcept*, name: HumanName,
        telecom: ContactPoint*, address: Address, gender: code, organization: Reference, period: Period""",
    "Communication": "modifierExtension: Extension*, language: CodeableConcept!, preferred: boolean",
    "Link": "modifierExtension: Extension*, other: Reference!, type: code!",
    "Identifier": "use: code, type: CodeableConcept, system: uri, value: string, period: Period, assigner: Reference",
    "HumanName": """use: code, text: string, family: string, given: string*, prefix: string*, suffix: string*,
        period: Period""",
    "ContactPoint": "system: code, value: string, use: code, rank: positiveInt, period: Period",
    "Address": """use: code, type: code, text: string, line: string*, city: string, district: string,
        state: string, postalCode: string, country: string, period: Period""",
    "Period": "start: dateTime, end: dateTime",
    "CodeableConcept": "coding: Coding*, text: string",
    "Coding": "system: uri, version: string, code: code, display: string, userSelected: boolean",
    "Reference": "reference: string, type: uri, identifier: Identifier, display: string",
    "Attachment": """contentType: code, language: code, data: base64Binary, url: uri, size: unsignedInt,
        hash: base64Binary, title: string, creation: dateTime""",
    "Meta": "versionId: id, lastUpdated: instant, source: uri, profile: uri*, security: Coding*, tag: Coding*",
    "Narrative": "status: code!, div: xhtml!",
    "Extension": """url: uri!, valueBoolean: boolean, valueInteger: integer, valuePositiveInt: positiveInt,
        valueUnsignedInt: unsignedInt, valueDecimal: decimal, valueString: string, valueMarkdown: string,
        valueCode: code, valueId: id, valueUri: uri, valueUrl: uri, valueCanonical: uri, valueOid: oid,
        valueUuid: uuid, valueBase64Binary: base64Binary, valueDate: date, valueDateTime: dateTime,
        valueInstant: instant, valueTime: time, valueAddress: Address, valueAttachment: Attachment,
        valueCodeableConcept: CodeableConcept, valueCoding: Coding, valueContactPoint: ContactPoint,
        valueHumanName: HumanName, valueIdentifier: Identifier, valueMeta: Meta, valuePeriod: Period,
        valueReference: Reference, valueQuantity: Quantity, valueMoney: Money, valueRatio: Ratio""",
    "Quantity": "value: decimal, comparator: code, unit: string, system: uri, code: code",
    "Money": "value: decimal, currency: currency",
    "Ratio": "numerator: Quantity, denominator: Quantity",
    "Element": "id: string, extension: Extension*",
}

# Additional extension value types. Like contained resources, they are reported as unchecked.
OPAQUE_EXTENSION_TYPES = """Age Annotation ContactDetail Contributor Count DataRequirement Distance Dosage Duration
    Expression ParameterDefinition Range RelatedArtifact SampledData Signature Timing TriggerDefinition
    UsageContext""".split()

# Allowed codes for elements with a required value set binding.
BINDINGS = {
    "Patient.resourceType": ("Patient",),
    "Patient.gender": GENDERS,
    "Contact.gender": GENDERS,
    "Link.type": ("replaced-by", "replaces", "refer", "seealso"),
    "Identifier.use": ("usual", "official", "temp", "secondary", "old"),
    "HumanName.use": (
        "usual",
        "official",
        "temp",
        "nickname",
        "anonymous",
        "old",
        "maiden",
    ),
    "ContactPoint.system": ("phone", "fax", "email", "pager", "url", "sms", "other"),
    "ContactPoint.use": ("home", "work", "temp", "old", "mobile"),
    "Address.use": ("home", "work", "temp", "old", "billing"),
    "Address.type": ("postal", "physical", "both"),
    "Narrative.status": ("generated", "extensions", "additional", "empty"),
    "Quantity.comparator": ("<", "<=", ">=", ">"),
}

# Groups of mutually exclusive Patient elements.
CHOICES = (
    ("deceasedBoolean", "deceasedDateTime"),
    ("multipleBirthBoolean", "multipleBirthInteger"),
)

# A contact must have at least one of these elements.
CONTACT_DETAILS = ("name", "telecom", "address", "organization")

# Invariants where the presence of one element requires another.
DEPENDENT_FIELD_RULES = {
    "cpt-2": ("ContactPoint", {"value": "system"}),
    "att-1": ("Attachment", {"data": "contentType"}),
    "qty-3": ("Quantity", {"code": "system"}),
    "rat-1": ("Ratio", {"numerator": "denominator", "denominator": "numerator"}),
}

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "-(0[1-9]|1[0-2])"
_DAY = "-(0[1-9]|[12][0-9]|3[01])"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?"
_TIMEZONE_PATTERN = "(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))"

# Maps each primitive type to its JSON type and validation regex.
PRIMITIVES = {
    "string": ("string", r"(?=\s*\S)[^\x00-\x08\x0B\x0C\x0E-\x1F]{1,1048576}"),
    "code": ("string", r"\S++(\s\S++)*+"),
    "dateTime": (
        "string",
        f"{_YEAR}({_MONTH}({_DAY}(T{_TIME_PATTERN}{_TIMEZONE_PATTERN})?)?)?",
    ),
    "date": ("string", f"{_YEAR}({_MONTH}({_DAY})?)?"),
    "instant": ("string", f"{_YEAR}{_MONTH}{_DAY}T{_TIME_PATTERN}{_TIMEZONE_PATTERN}"),
    "time": ("string", _TIME_PATTERN),
    "uri": ("string", r"\S+"),
    "uuid": ("string", "urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
    "oid": ("string", r"urn:oid:[0-2](\.(0|[1-9][0-9]*))++"),
    "currency": ("string", "[A-Z]{3}"),
    "xhtml": (
        "string",
        r"""(?s)\s*<div\s[^>]*xmlns=["']http://www\.w3\.org/1999/xhtml["'].*</div>\s*""",
    ),
    "id": ("string", "[A-Za-z0-9.-]{1,64}"),
    "base64Binary": ("string", r"(\s*+[0-9a-zA-Z+/=]{4}\s*+)++"),
    "boolean": ("boolean", "true|false"),
    "integer": ("number", "-?[0-9]{1,10}"),
    "positiveInt": ("number", "[1-9][0-9]{0,9}"),
    "unsignedInt": ("number", "[0-9]{1,10}"),
    "decimal": ("number", ".+"),
}


def get_type_elements(type_name: str) -> dict[str, tuple[str, str]]:
    """Return {name: (type, cardinality marker)} for a type's elements, including those inherited from Element."""
    elements = re.findall(
        r"(\w+): (\w+)([*!]?)", f"{ELEMENTS['Element']}, {ELEMENTS[type_name]}"
    )
    return {
        name: (element_type, cardinality)
        for name, element_type, cardinality in elements
    }


def build_inverted_period_sql(start: str, end: str) -> str:
    """Build a SQL predicate for a period that ends before it starts, given string-typed SQL expressions for its bounds."""
    return f"""if(least(length({start}), length({end})) > 10,
        try_cast({start} AS timestamp) > try_cast({end} AS timestamp), left({start}, length({end})) > {end})"""
