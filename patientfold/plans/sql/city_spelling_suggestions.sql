-- uses: clean_addresses
WITH towns AS MATERIALIZED (SELECT DISTINCT ville, $match_key(ville) AS town_key FROM postal_directory),
cities AS MATERIALIZED (
    SELECT * FROM (SELECT city, $match_key(city) AS city_key, count(*) AS n_rows
                   FROM clean_addresses WHERE coalesce(country, 'France') = 'France' GROUP BY city)
    ANTI JOIN towns ON town_key = city_key
    WHERE city_key IS NOT NULL),
-- Edit distances are counted in bytes here, so each letter is first given a one-byte code.
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY letter) AS letters,
           array_to_string(list_transform(range(1, count(*) + 1), lambda code: chr(code::INT)), '') AS codes
    FROM (SELECT unnest(string_split(town_key, '')) AS letter FROM towns
          UNION SELECT unnest(string_split(city_key, '')) FROM cities)),
coded_towns AS MATERIALIZED (SELECT ville, translate(town_key, letters, codes) AS town_code FROM towns, alphabet),
coded_cities AS MATERIALIZED (SELECT *, translate(city_key, letters, codes) AS city_code FROM cities, alphabet)
SELECT city, ville AS suggested_city, levenshtein(city_code, town_code)::INT AS distance, n_rows
FROM coded_cities LEFT JOIN coded_towns ON levenshtein(city_code, town_code) <= 2
QUALIFY row_number() OVER (PARTITION BY city ORDER BY distance, ville) = 1
