-- uses: address_timeline
WITH periods AS (
    SELECT master_id, address_rank, start_date, coalesce(end_date, DATE '20000-01-01') AS last_day,
           max(last_day) OVER (PARTITION BY master_id ORDER BY address_rank DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cover
    FROM address_timeline
    WHERE start_date <= coalesce(end_date, start_date))
SELECT master_id, address_rank, 'gap' AS issue, (start_date - cover - 1)::INT AS n_days
FROM periods WHERE start_date > cover + 1
UNION ALL
SELECT master_id, address_rank, 'overlap', (nullif(least(cover, last_day), DATE '20000-01-01') - start_date + 1)::INT
FROM periods WHERE start_date <= cover
