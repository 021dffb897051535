-- uses: daily_documents, replaced_patient_stubs
-- The server's whole content before and after all messages, compared id by id.
WITH newest AS (
    SELECT * FROM extract_updates
    QUALIFY row_number() OVER (PARTITION BY extract_name, $trimmed(ipp) ORDER BY sent_at DESC, message_id DESC) = 1),
later_patients AS (FROM patients UNION ALL BY NAME FROM newest WHERE extract_name = 'patients'),
later_life_cycle AS (
    SELECT e.* FROM identifiants_ipp e
    ANTI JOIN newest m ON m.extract_name = 'identifiants_ipp' AND $trimmed(m.ipp) = $trimmed(e.ipp)
    UNION ALL BY NAME FROM newest WHERE extract_name = 'identifiants_ipp'),
later_stubs AS (
    WITH patients AS (FROM later_patients), identifiants_ipp AS (FROM later_life_cycle)
    SELECT * FROM ($statement(replaced_patient_stubs))),
earlier AS (SELECT id, patient_fhir AS old FROM daily_documents WHERE state = 0 UNION ALL FROM replaced_patient_stubs),
later AS (SELECT id, patient_fhir FROM daily_documents WHERE next_day IS NULL UNION ALL FROM later_stubs)
SELECT bundle_number, count(*) AS n_entries,
       '{"resourceType":"Bundle","type":"batch","entry":[' || string_agg(entry, ',' ORDER BY id) || ']}' AS bundle_fhir
FROM (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100 + 1 AS bundle_number,
             CASE WHEN patient_fhir IS NULL THEN '{"request":{"method":"DELETE"'
                  ELSE '{"resource":' || patient_fhir || ',"request":{"method":"PUT"' END
             || ',"url":' || to_json('Patient/' || id) || '}}' AS entry
      FROM earlier FULL JOIN later USING (id)
      WHERE old IS DISTINCT FROM patient_fhir AND regexp_full_match(id, '[A-Za-z0-9.-]{1,64}'))
GROUP BY bundle_number
