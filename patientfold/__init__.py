"""Merge a hospital's overlapping identity extracts into one FHIR R4 Patient per person."""

__version__ = "0.2.0"
