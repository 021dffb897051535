-- uses: id_redirects, master_records
WITH RECURSIVE
steps AS (
    SELECT source_id, min(target_id) AS target_id
    FROM id_redirects WHERE source_id != target_id AND source_id NOT IN (SELECT master_id FROM master_records)
    GROUP BY source_id HAVING count(*) = 1),
walks AS (FROM steps UNION SELECT w.source_id, s.target_id FROM walks w JOIN steps s ON s.source_id = w.target_id)
SELECT source_id AS id,
       to_json({'resourceType': 'Patient', 'id': source_id, 'active': false,
                'link': [{'other': {'reference': 'Patient/' || master_id}, 'type': 'replaced-by'}]})::VARCHAR
           AS patient_fhir
FROM walks JOIN master_records ON master_id = target_id
WHERE regexp_full_match(source_id, '[A-Za-z0-9.-]{1,64}') AND regexp_full_match(master_id, '[A-Za-z0-9.-]{1,64}')
