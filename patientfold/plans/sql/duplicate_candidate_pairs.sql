-- uses: patient_traits
-- Edit distances are counted in bytes here, so each letter is first given a one-byte code.
WITH alphabet AS (
    SELECT string_agg(letter, '' ORDER BY letter) AS letters,
           array_to_string(list_transform(range(1, count(*) + 1), lambda code: chr(code::INT)), '') AS codes
    FROM (SELECT DISTINCT unnest(string_split(family || given, '')) AS letter FROM patient_traits)),
coded AS MATERIALIZED (
    SELECT master_id, translate(family, letters, codes) AS family, translate(given, letters, codes) AS given,
           birth_date::VARCHAR AS born
    FROM patient_traits, alphabet),
pairs AS (
    SELECT a.master_id AS master_id_a, b.master_id AS master_id_b, 'none' AS differs_in, 0 AS distance
    FROM coded a JOIN coded b USING (family, given, born)
    UNION ALL
    SELECT a.master_id, b.master_id, 'family', levenshtein(a.family, b.family)::INT
    FROM coded a JOIN coded b USING (given, born) WHERE levenshtein(a.family, b.family) IN (1, 2)
    UNION ALL
    SELECT a.master_id, b.master_id, 'given', levenshtein(a.given, b.given)::INT
    FROM coded a JOIN coded b USING (family, born) WHERE levenshtein(a.given, b.given) IN (1, 2)
    UNION ALL
    SELECT a.master_id, b.master_id, 'birth_date', 1
    FROM coded a JOIN coded b USING (family, given) WHERE hamming(a.born, b.born) = 1)
SELECT * FROM pairs WHERE master_id_a < master_id_b
