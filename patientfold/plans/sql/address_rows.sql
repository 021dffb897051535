SELECT $trimmed(ipp) AS source_id,
       array_to_string(list_transform(
           regexp_extract_all($titled(ligne_adresse), 'R\.|[\pL\p{Nd}_]+|[^\pL\p{Nd}_]'),
           lambda word: CASE word WHEN 'Bd' THEN 'Boulevard' WHEN 'Bld' THEN 'Boulevard'
                                  WHEN 'Av' THEN 'Avenue' WHEN 'R.' THEN 'Rue' ELSE word END), '') AS line,
       $trimmed(code_postal) AS postal_code,
       $titled(ville) AS city,
       $titled(pays) AS country,
       $date(date_debut) AS start_date,
       $date(date_fin) AS end_date,
       adresses.*
FROM adresses
