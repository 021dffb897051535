SELECT extract_name, $trimmed(ipp) AS source_id, count(*) AS n_rows
FROM (SELECT 'patients' AS extract_name, ipp FROM patients
      UNION ALL SELECT 'adresses', ipp FROM adresses
      UNION ALL SELECT 'opposition_recherche', ipp FROM opposition_recherche)
GROUP BY ALL
