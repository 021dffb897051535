-- uses: master_records, address_timeline, resolved_addresses
WITH homes AS (SELECT * FROM address_timeline SEMI JOIN master_records USING (master_id) WHERE address_rank = 1)
SELECT master_id, 'no_address' AS issue FROM master_records ANTI JOIN homes USING (master_id)
UNION SELECT master_id, 'home_ended' FROM homes WHERE end_date < DATE '2024-01-01'
UNION SELECT master_id, 'home_in_future' FROM homes WHERE start_date > DATE '2024-01-01'
UNION SELECT master_id, 'home_undated' FROM homes WHERE start_date IS NULL
UNION SELECT master_id, 'home_incomplete' FROM homes WHERE line IS NULL OR postal_code IS NULL OR city IS NULL
UNION SELECT master_id, 'other_open' FROM address_timeline SEMI JOIN homes USING (master_id)
      WHERE address_use = 'old' AND end_date IS NULL
UNION SELECT master_id, 'labelled_former'
      FROM (SELECT master_id, line, postal_code, city, country, start_date, end_date FROM homes
            INTERSECT
            SELECT master_id, line, postal_code, city, country, start_date, end_date FROM resolved_addresses
            WHERE lower($trimmed(type_adresse)) = 'ancienne')
