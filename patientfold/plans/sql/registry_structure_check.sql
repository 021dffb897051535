-- uses: patient_registry_table
WITH identifiers AS (SELECT id, unnest(identifier).value AS value FROM patient_registry_table),
faults AS (
    SELECT id, 'bad_id' AS rule FROM patient_registry_table WHERE NOT regexp_full_match(id, '[A-Za-z0-9.-]{1,64}')
    UNION ALL
    SELECT id, 'empty_name' FROM (SELECT id, unnest(name) AS n FROM patient_registry_table)
    WHERE n.family IS NULL AND n.given IS NULL
    UNION ALL
    SELECT id, 'period_reversed' FROM (SELECT id, unnest(address) AS a FROM patient_registry_table)
    WHERE a.period."end" < a.period.start
    UNION ALL
    SELECT id, 'death_before_birth' FROM patient_registry_table WHERE deceasedDateTime < birthDate
    UNION ALL
    SELECT id, 'shared_identifier' FROM identifiers a
    WHERE EXISTS (SELECT 1 FROM identifiers b WHERE b.value = a.value AND b.id != a.id))
SELECT id, rule, count(*) AS n_elements FROM faults GROUP BY ALL
