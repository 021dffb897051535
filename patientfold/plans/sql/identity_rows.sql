SELECT $trimmed(ipp) AS source_id,
       upper($trimmed(nom_naissance)) AS birth_name,
       upper($trimmed(nom_usuel)) AS usual_name,
       nullif(list_filter(
           list_transform(CASE WHEN json_valid(prenoms) THEN from_json(prenoms, '["VARCHAR"]') END,
                          lambda name: $titled(name)),
           lambda name: name IS NOT NULL), []) AS given_names,
       $date(date_naissance) AS birth_date,
       coalesce($gender(sexe), 'unknown') AS gender,
       $date(date_deces) AS death_date,
       $date(date_fin_validite) AS valid_until,
       patients.*
FROM patients
