WITH firsts AS (
    SELECT ligne_adresse,
           list_filter(list_transform($words(ligne_adresse), lambda t: regexp_replace(lower(t), '\.$', '')),
                       lambda t: regexp_full_match(t, '\pL+') AND t NOT IN ('bis', 'ter'))[1] AS word
    FROM adresses)
SELECT word, count(*) AS n_rows, min(ligne_adresse) AS example_line
FROM firsts
WHERE length(word) <= 5 AND word NOT IN (SELECT unnest([abbreviation, lower(full_word)]) FROM street_abbreviations)
GROUP BY word
ORDER BY n_rows DESC, word
LIMIT 100
