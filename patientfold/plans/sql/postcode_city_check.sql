-- uses: clean_addresses
WITH towns AS MATERIALIZED (SELECT code_postal, $match_key(ville) AS town_key FROM postal_directory),
places AS MATERIALIZED (
    SELECT postal_code, city, $match_key(city) AS city_key, count(*) AS n_rows
    FROM clean_addresses WHERE coalesce(country, 'France') = 'France' GROUP BY postal_code, city),
judged AS (
    SELECT *, CASE WHEN EXISTS (SELECT 1 FROM towns WHERE code_postal = postal_code AND town_key = city_key) THEN 'ok'
                   WHEN postal_code IS NULL THEN 'missing_postcode'
                   WHEN NOT regexp_full_match(postal_code, '[0-9]{5}') THEN 'bad_format'
                   WHEN postal_code NOT IN (SELECT code_postal FROM towns) THEN 'unknown_postcode'
                   ELSE 'city_mismatch' END AS status
    FROM places)
SELECT postal_code, city, status,
       (SELECT CASE WHEN count(DISTINCT code_postal) = 1 THEN min(code_postal) END
        FROM towns WHERE town_key = city_key AND status != 'ok') AS suggested_postcode,
       n_rows
FROM judged
