-- uses: daily_documents, registry_incremental_merge
SELECT id,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN patient_fhir IS NULL THEN 'delete' ELSE 'update' END AS change,
       list_filter(['identifier', 'active', 'name', 'gender', 'birthDate', 'deceasedDateTime', 'address', 'extension'],
                   lambda field: earlier != patient_fhir
                       AND json_extract(earlier, field) IS DISTINCT FROM json_extract(patient_fhir, field)
       ) AS changed_fields,
       patient_fhir
FROM (SELECT id, patient_fhir AS earlier FROM daily_documents WHERE state = 0)
FULL JOIN registry_incremental_merge USING (id)
WHERE earlier IS DISTINCT FROM patient_fhir
