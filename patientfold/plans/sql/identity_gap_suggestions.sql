-- uses: identity_field_values
SELECT master_id, field, min(value) AS suggested_value, list_sort(list(DISTINCT source_id)) AS donor_ids
FROM identity_field_values
WHERE kept_value IS NULL
GROUP BY master_id, field
HAVING count(DISTINCT value) = 1
