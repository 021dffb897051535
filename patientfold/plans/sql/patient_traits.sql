-- uses: master_records
SELECT master_id, $match_key(birth_name) AS family, $match_key(given_names[1]) AS given, birth_date
FROM master_records
WHERE family IS NOT NULL AND given IS NOT NULL AND birth_date IS NOT NULL
