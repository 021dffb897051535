SELECT 'sexe' AS column_name, sexe AS raw_value, $gender(sexe) AS mapped_value, count(*) AS n_rows
FROM patients GROUP BY sexe
UNION ALL
SELECT 'statut', statut, $status(statut), count(*) FROM identifiants_ipp GROUP BY statut
UNION ALL
SELECT 'opposition', opposition, ($answer(opposition))::VARCHAR, count(*) FROM opposition_recherche GROUP BY opposition
