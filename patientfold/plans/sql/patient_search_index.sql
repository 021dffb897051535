-- uses: master_records, address_timeline
WITH texts AS (
    SELECT master_id, 'family' AS kind, unnest([birth_name, usual_name]) AS text FROM master_records
    UNION ALL SELECT master_id, 'given', unnest(given_names) FROM master_records
    UNION ALL SELECT master_id, 'city', city FROM master_records JOIN address_timeline USING (master_id))
SELECT master_id, kind, $match_key(text) AS match_key, count(*) AS n_values
FROM texts
WHERE match_key IS NOT NULL
GROUP BY ALL
