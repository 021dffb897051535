"""The pipeline that consolidates cleaned rows into Patient resources.

identities ─ resolve ─ master records ──────────────┐
addresses  ─ resolve ─ dedupe open rows ─ group ─── enrich ─ resources ─ documents
answers    ─ latest per id ─ resolve ─ latest ──────┘
life cycle ─ redirects, used by each resolve step
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.operators import addresses, cleaning, consent, identity, resources
from patientfold.settings import RegistrySettings
from patientfold.sources.extracts import (
    ADDRESSES,
    ANSWERS,
    LIFE_CYCLE,
    PATIENTS,
    Extracts,
)


@dataclass(frozen=True, eq=False)
class Consolidation:
    """Exposes each stage of a registry run as a lazy DataFrame, so a job computes only the stages it uses.

    `reduced` means that no id has many duplicate open addresses, so map-side aggregation would save little.
    """

    identities: DataFrame
    redirects: DataFrame
    addresses: DataFrame
    answers: DataFrame
    reduced: bool = False

    @classmethod
    def of(cls, extracts: Extracts) -> "Consolidation":
        """Build the pipeline from the four raw extracts."""
        return cls(
            identities=cleaning.clean_identities(extracts[PATIENTS]),
            redirects=identity.redirects(
                cleaning.clean_life_cycle(extracts[LIFE_CYCLE])
            ),
            addresses=cleaning.clean_addresses(extracts[ADDRESSES]),
            answers=cleaning.clean_answers(extracts[ANSWERS]),
        )

    @cached_property
    def resolved_identities(self) -> DataFrame:
        """The identity rows with their master ids."""
        return identity.resolve_master_ids(self.identities, self.redirects)

    @cached_property
    def resolved_addresses(self) -> DataFrame:
        """The address rows with their master ids."""
        return identity.resolve_master_ids(self.addresses, self.redirects)

    @cached_property
    def resolved_answers(self) -> DataFrame:
        """The consent answers with their master ids."""
        return identity.resolve_master_ids(self.answers, self.redirects)

    @cached_property
    def masters(self) -> DataFrame:
        """One master record per patient."""
        return identity.master_records(self.identities, self.redirects)

    @cached_property
    def master_ids(self) -> DataFrame:
        """The master id of each patient."""
        return identity.master_ids(self.identities, self.redirects)

    @cached_property
    def kept_addresses(self) -> DataFrame:
        """The address rows that the registry publishes, with open periods deduplicated."""
        resolved = self.resolved_addresses
        return addresses.drop_repeated_open_periods(
            resolved.repartition("master_id") if self.reduced else resolved
        )

    @cached_property
    def homes(self) -> DataFrame:
        """The home address of each master id that has an address."""
        return addresses.homes(self.addresses, self.redirects)

    @cached_property
    def latest_answers(self) -> DataFrame:
        """The latest consent answer of each master id that has one."""
        return consent.latest_answers(self.answers, self.redirects)

    @cached_property
    def patients(self) -> DataFrame:
        """The master records enriched with their address history and latest consent answer."""
        histories = addresses.collect_address_history(
            self.kept_addresses, self.master_ids
        )
        return resources.enrich_master_records(
            self.masters, histories, self.latest_answers
        )

    def registry(self, settings: RegistrySettings) -> DataFrame:
        """Return one typed, nested Patient resource per patient."""
        return self.patients.select(*resources.resource_columns(settings))

    def registry_of_homes(self, settings: RegistrySettings) -> DataFrame:
        """Return the registry with home addresses only, so current-state reports avoid collecting address histories."""
        homes = self.homes.selectExpr("master_id", "array(struct(*)) AS addresses")
        return resources.enrich_master_records(
            self.masters, homes, self.latest_answers
        ).select(*resources.resource_columns(settings))

    def documents(self, settings: RegistrySettings) -> DataFrame:
        """Return one (id, patient_fhir) row per patient, with the resource as compact JSON."""
        return self.patients.select(
            F.col("master_id").alias("id"), resources.document_column(settings)
        )
