-- uses: identity_rows
SELECT DISTINCT source_id, birth_name, usual_name, given_names, birth_date, gender, death_date, valid_until
FROM identity_rows
