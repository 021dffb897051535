-- uses: address_rows
SELECT source_id, line, postal_code, city, country, start_date, end_date FROM address_rows
