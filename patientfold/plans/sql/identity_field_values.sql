-- uses: resolved_identities, master_records
WITH records AS (
    SELECT master_id, source_id, birth_name, usual_name, given_names, birth_date, gender, death_date
    FROM resolved_identities
    UNION ALL
    SELECT master_id, NULL, birth_name, usual_name, given_names, birth_date, gender, death_date FROM master_records),
fields AS (
    SELECT master_id, source_id,
           unnest(['birth_name', 'usual_name', 'first_given', 'birth_date', 'gender', 'death_date']) AS field,
           unnest([birth_name, usual_name, given_names[1], birth_date::VARCHAR, nullif(gender, 'unknown'),
                   death_date::VARCHAR]) AS value
    FROM records)
SELECT master_id, field, one.source_id, one.value, kept.value AS kept_value
FROM fields one JOIN fields kept USING (master_id, field)
WHERE one.source_id IS NOT NULL AND one.value IS NOT NULL AND kept.source_id IS NULL
