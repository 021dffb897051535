-- uses: clean_patients, master_records, patient_registry_table
SELECT 'patients' AS stage, count(*) AS n_rows FROM patients
UNION ALL SELECT 'identifiants_ipp', count(*) FROM identifiants_ipp
UNION ALL SELECT 'adresses', count(*) FROM adresses
UNION ALL SELECT 'opposition_recherche', count(*) FROM opposition_recherche
UNION ALL SELECT 'clean_patients', count(*) FROM clean_patients
UNION ALL SELECT 'master_records', count(*) FROM master_records
UNION ALL SELECT 'resources', count(*) FROM patient_registry_table
