-- uses: master_records, address_timeline
SELECT line, postal_code, city, count(*) AS n_patients, count(DISTINCT birth_name) AS n_birth_names,
       min(master_id) AS first_master_id
FROM master_records JOIN address_timeline USING (master_id)
WHERE address_rank = 1 AND line IS NOT NULL AND postal_code IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
