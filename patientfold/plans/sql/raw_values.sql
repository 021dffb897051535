SELECT 'patients' AS extract_name, * FROM patients UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'identifiants_ipp', * FROM identifiants_ipp UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'adresses', * FROM adresses UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'opposition_recherche', *
FROM opposition_recherche UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
