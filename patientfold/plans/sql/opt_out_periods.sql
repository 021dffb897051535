-- uses: resolved_answers
WITH days AS (
    SELECT master_id, recorded_on, max(opted_out) AS opted_out
    FROM resolved_answers WHERE opted_out IS NOT NULL AND recorded_on IS NOT NULL GROUP BY master_id, recorded_on),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY master_id ORDER BY recorded_on)
              - row_number() OVER (PARTITION BY master_id, opted_out ORDER BY recorded_on) AS run
    FROM days)
SELECT master_id, min(recorded_on) AS start_date,
       lead(min(recorded_on)) OVER (PARTITION BY master_id ORDER BY min(recorded_on)) - 1 AS end_date,
       opted_out, count(*) AS n_days_answered
FROM runs
GROUP BY master_id, opted_out, run
