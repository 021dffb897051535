-- uses: daily_documents
SELECT id, patient_fhir FROM daily_documents WHERE next_day IS NULL
