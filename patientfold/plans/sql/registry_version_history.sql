-- uses: daily_documents
SELECT id,
       (row_number() OVER (PARTITION BY id ORDER BY min(state)))::INT AS version,
       first(day ORDER BY state) AS valid_from,
       last(next_day ORDER BY state) AS valid_to,
       patient_fhir
FROM (SELECT *, state - row_number() OVER (PARTITION BY id, patient_fhir ORDER BY state) AS run FROM daily_documents)
GROUP BY id, patient_fhir, run
