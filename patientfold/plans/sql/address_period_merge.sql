-- uses: resolved_addresses
WITH periods AS (
    SELECT master_id, line, city, postal_code, start_date, end_date,
           max(coalesce(end_date, DATE '20000-01-01')) OVER (
               PARTITION BY master_id, line, city, postal_code ORDER BY start_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cover
    FROM resolved_addresses
    WHERE start_date <= coalesce(end_date, start_date)),
stays AS (
    SELECT *, count(*) FILTER (start_date > cover + 1) OVER (
                  PARTITION BY master_id, line, city, postal_code ORDER BY start_date) AS stay
    FROM periods)
SELECT master_id, line, city, postal_code, min(start_date) AS start_date,
       CASE WHEN count(end_date) = count(*) THEN max(end_date) END AS end_date, count(*) AS n_rows
FROM stays
GROUP BY master_id, line, city, postal_code, stay
