-- The registry fully rebuilt for state 0, the extracts, and for the state after each day's delivery.
-- Every id is prefixed with its state, which keeps the states apart during the one rebuild.
WITH states AS (
    SELECT day, row_number() OVER (ORDER BY day NULLS FIRST) - 1 AS state, '<state ' || state || '>' AS prefix
    FROM (SELECT received_at::DATE AS day FROM extract_updates UNION SELECT NULL)),
messages AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT * FROM extract_updates) JOIN states ON received_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY state, extract_name, $trimmed(ipp)
                               ORDER BY sent_at DESC, message_id DESC) = 1
            OR extract_name IN ('adresses', 'opposition_recherche')),
extracts AS (
    SELECT 'patients' AS extract_name, * FROM patients
    UNION ALL BY NAME SELECT 'identifiants_ipp' AS extract_name, * FROM identifiants_ipp
    UNION ALL BY NAME SELECT 'adresses' AS extract_name, * FROM adresses
    UNION ALL BY NAME SELECT 'opposition_recherche' AS extract_name, * FROM opposition_recherche),
per_state AS (SELECT *, unnest((SELECT list(prefix) FROM states)) AS prefix FROM extracts),
in_force AS MATERIALIZED (
    SELECT * REPLACE (prefix || $trimmed(ipp) AS ipp, prefix || $trimmed(ipp_principal) AS ipp_principal)
    FROM (SELECT e.* FROM per_state e
          ANTI JOIN (SELECT * FROM messages WHERE extract_name IN ('patients', 'identifiants_ipp')) m
              ON m.prefix = e.prefix AND m.extract_name = e.extract_name AND $trimmed(m.ipp) = $trimmed(e.ipp)
          UNION ALL BY NAME SELECT * FROM messages)),
rebuilt AS (
    WITH patients AS (SELECT * FROM in_force WHERE extract_name = 'patients'),
         identifiants_ipp AS (SELECT * FROM in_force WHERE extract_name = 'identifiants_ipp'),
         adresses AS (SELECT * FROM in_force WHERE extract_name = 'adresses'),
         opposition_recherche AS (SELECT * FROM in_force WHERE extract_name = 'opposition_recherche')
    SELECT * FROM ($statement(patient_documents)))
SELECT state, day, next_day, replace(id, prefix, '') AS id, replace(patient_fhir, prefix, '') AS patient_fhir
FROM rebuilt
JOIN (SELECT *, lead(day) OVER (ORDER BY state) AS next_day FROM states) ON prefix = regexp_extract(id, '^<state \d+>')
