-- uses: resolved_identities
WITH ids AS (
    SELECT master_id, list(source_id ORDER BY source_id != master_id, source_id) AS source_ids
    FROM (SELECT DISTINCT master_id, source_id FROM resolved_identities)
    GROUP BY master_id)
SELECT master_id, source_ids, birth_name, usual_name, given_names, birth_date, gender, death_date, valid_until
FROM resolved_identities JOIN ids USING (master_id)
WHERE source_id = master_id
QUALIFY row_number() OVER (
    PARTITION BY master_id
    ORDER BY (birth_name IS NULL)::INT + (usual_name IS NULL)::INT + (given_names IS NULL)::INT
             + (birth_date IS NULL)::INT + (death_date IS NULL)::INT + (valid_until IS NULL)::INT,
             birth_name, usual_name, given_names, birth_date, gender, death_date, valid_until) = 1
