-- uses: patient_documents, master_records
SELECT id, valid_until, replace(patient_fhir, '"active":true', '"active":false') AS patient_fhir
FROM patient_documents JOIN master_records ON master_id = id
WHERE valid_until BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
