-- uses: distinct_messages
WITH patients AS (SELECT * FROM distinct_messages WHERE extract_name = 'patients')
SELECT source_id, message_id, birth_name, usual_name, given_names, birth_date, gender, death_date, valid_until,
       count(*) OVER (PARTITION BY source_id) AS n_messages
FROM ($statement(identity_rows))
WHERE source_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY sent_at DESC, message_id DESC) = 1
