WITH lines AS (
    SELECT ligne_adresse AS raw_line, $titled(ligne_adresse) AS titled, count(*) AS n_rows
    FROM adresses WHERE ligne_adresse IS NOT NULL GROUP BY ligne_adresse),
tokens AS (
    SELECT raw_line, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT raw_line, $words(titled) AS tokens FROM lines))
SELECT raw_line, string_agg(coalesce(full_word, token), ' ' ORDER BY place) AS line,
       count(full_word)::INT AS n_expanded, n_rows
FROM lines
LEFT JOIN tokens USING (raw_line)
LEFT JOIN street_abbreviations ON abbreviation = regexp_replace(lower(token), '\.$', '')
GROUP BY raw_line, n_rows
