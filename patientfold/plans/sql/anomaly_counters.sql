-- uses: extract_quarantine
WITH rules AS (
    SELECT 'patients' AS extract_name, count(*) AS n_total,
           unnest(['missing_id', 'unreadable_date', 'birth_out_of_range', 'death_before_birth']) AS rule
    FROM patients
    UNION ALL
    SELECT 'adresses', count(*), unnest(['missing_id', 'unreadable_date', 'period_reversed', 'invalid_postcode'])
    FROM adresses
    UNION ALL
    SELECT 'opposition_recherche', count(*),
           unnest(['missing_id', 'unreadable_date', 'unreadable_answer', 'future_answer'])
    FROM opposition_recherche)
SELECT extract_name, rule, count(raw_values) AS n_rows, count(DISTINCT source_id) AS n_ids,
       count(raw_values) / nullif(n_total, 0) AS share
FROM rules LEFT JOIN extract_quarantine USING (extract_name, rule)
GROUP BY extract_name, rule, n_total
