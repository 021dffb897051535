"""Hospital- and run-specific settings."""

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class RegistrySettings:
    """Settings used to build Patient resources from the extracts.

    Attributes:
        run_date: the date on which a record must still be valid to be published as active.
        identifier_system: the namespace URI for the hospital's patient ids.
        opt_out_url: the URL of the research opt-out extension.
    """

    run_date: date = field(default_factory=date.today)
    identifier_system: str = "https://hospital.example/ipp"
    opt_out_url: str = "https://hospital.example/opposition"
