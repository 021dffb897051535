-- uses: patient_registry_table
WITH living AS (
    SELECT CASE WHEN address IS NULL THEN 'none'
                WHEN address[1].country != 'France' THEN 'abroad'
                WHEN regexp_full_match(address[1].postalCode, '[0-9]{5}') THEN left(address[1].postalCode, 2)
                ELSE 'unknown' END AS area,
           address[1].city AS city, extension[1].valueBoolean AS opted_out
    FROM patient_registry_table
    WHERE active AND deceasedDateTime IS NULL)
SELECT area, count(*) AS n_patients, count(*) FILTER (opted_out) AS n_opted_out,
       (SELECT city FROM living b WHERE b.area = a.area AND city IS NOT NULL
        GROUP BY city ORDER BY count(*) DESC, city LIMIT 1) AS top_city
FROM living a
GROUP BY area
