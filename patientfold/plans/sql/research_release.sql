-- uses: research_cohort, cohort_objection_leaks, master_records, address_timeline
-- For groups of five, and for the key "study-2024", whose two HMAC pads are spelt out.
WITH eligible AS (
    SELECT master_id, gender, year(birth_date)::INT AS birth_year,
           CASE WHEN address_rank IS NULL THEN 'none' WHEN country != 'France' THEN 'abroad'
                WHEN regexp_full_match(postal_code, '[0-9]{5}') THEN left(postal_code, 2) ELSE 'unknown' END AS area
    FROM master_records SEMI JOIN research_cohort USING (master_id) ANTI JOIN cohort_objection_leaks USING (master_id)
    LEFT JOIN (FROM address_timeline WHERE address_rank = 1) USING (master_id)),
by_year AS (SELECT *, 1 AS level FROM eligible QUALIFY count(*) OVER (PARTITION BY gender, birth_year, area) >= 5),
in_decades AS (SELECT * REPLACE (birth_year // 10 * 10 AS birth_year) FROM eligible ANTI JOIN by_year USING (master_id)),
by_decade AS (SELECT *, 2 FROM in_decades QUALIFY count(*) OVER (PARTITION BY gender, birth_year, area) >= 5),
anywhere AS (
    SELECT * REPLACE ('all' AS area), 3 FROM in_decades ANTI JOIN by_decade USING (master_id)
    QUALIFY count(*) OVER (PARTITION BY gender, birth_year) >= 5)
SELECT sha256(unhex(rpad('2f28293825716e6c6e68', 128, '5c')
                    || sha256(unhex(rpad('454243524f1b04060402', 128, '36')) || encode(master_id)))) AS pseudonym,
       level, gender, birth_year, area
FROM (FROM by_year UNION ALL FROM by_decade UNION ALL FROM anywhere)
