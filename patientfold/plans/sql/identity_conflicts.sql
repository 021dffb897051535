-- uses: identity_field_values
SELECT master_id, field, list_sort(list(DISTINCT value)) AS variants, kept_value
FROM identity_field_values
WHERE field != 'usual_name'
GROUP BY master_id, field, kept_value
HAVING count(DISTINCT value) > 1
