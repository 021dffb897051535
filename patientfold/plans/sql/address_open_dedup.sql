-- uses: resolved_addresses
SELECT master_id, line, postal_code, city, country, start_date, end_date
FROM resolved_addresses
QUALIFY row_number() OVER (PARTITION BY master_id, line, city, postal_code
                           ORDER BY start_date DESC NULLS LAST, end_date IS NOT NULL, country) = 1
        OR end_date IS NOT NULL
