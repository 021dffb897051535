-- uses: address_open_dedup
SELECT master_id,
       (row_number() OVER newest_first)::INT AS address_rank,
       CASE WHEN row_number() OVER newest_first = 1 THEN 'home' ELSE 'old' END AS address_use,
       line, postal_code, city, country, start_date, end_date
FROM address_open_dedup
WINDOW newest_first AS (
    PARTITION BY master_id
    ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS FIRST, line, city, postal_code, country)
