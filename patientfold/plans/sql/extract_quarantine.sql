-- uses: identity_rows, address_rows, answer_rows
WITH checked AS (
    SELECT 'patients' AS extract_name, source_id,
           unnest([CASE WHEN source_id IS NULL THEN 'missing_id' END,
                   CASE WHEN $unreadable(date_naissance) OR $unreadable(date_deces) OR $unreadable(date_fin_validite)
                        THEN 'unreadable_date' END,
                   CASE WHEN birth_date < DATE '1900-01-01' OR birth_date > DATE '2024-01-01'
                        THEN 'birth_out_of_range' END,
                   CASE WHEN death_date < birth_date THEN 'death_before_birth' END]) AS rule,
           [ipp, nom_naissance, nom_usuel, prenoms, date_naissance, sexe, date_deces, date_fin_validite] AS raw_values
    FROM identity_rows
    UNION ALL
    SELECT 'adresses', source_id,
           unnest([CASE WHEN source_id IS NULL THEN 'missing_id' END,
                   CASE WHEN $unreadable(date_debut) OR $unreadable(date_fin) THEN 'unreadable_date' END,
                   CASE WHEN end_date < start_date THEN 'period_reversed' END,
                   CASE WHEN coalesce(country, 'France') = 'France' AND NOT regexp_full_match(postal_code, '[0-9]{5}')
                        THEN 'invalid_postcode' END]),
           [ipp, ligne_adresse, code_postal, ville, pays, type_adresse, date_debut, date_fin]
    FROM address_rows
    UNION ALL
    SELECT 'opposition_recherche', source_id,
           unnest([CASE WHEN source_id IS NULL THEN 'missing_id' END,
                   CASE WHEN $unreadable(date_recueil) THEN 'unreadable_date' END,
                   CASE WHEN $trimmed(opposition) IS NOT NULL AND opted_out IS NULL THEN 'unreadable_answer' END,
                   CASE WHEN recorded_on > DATE '2024-01-01' THEN 'future_answer' END]),
           [ipp, opposition, date_recueil]
    FROM answer_rows)
SELECT * FROM checked WHERE rule IS NOT NULL
