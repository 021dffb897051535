-- uses: registry_incremental_merge
SELECT id, patient_fhir FROM registry_incremental_merge
