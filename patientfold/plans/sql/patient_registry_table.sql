-- uses: master_records, address_timeline, latest_opt_out
WITH histories AS (
    SELECT master_id,
           list({'use': address_use,
                 'line': CASE WHEN line IS NOT NULL THEN [line] END,
                 'city': city,
                 'postalCode': postal_code,
                 'country': country,
                 'period': CASE WHEN start_date IS NOT NULL OR end_date IS NOT NULL
                                THEN {'start': start_date::VARCHAR, 'end': end_date::VARCHAR} END}
                ORDER BY address_rank) AS address
    FROM address_timeline
    GROUP BY master_id)
SELECT 'Patient' AS resourceType,
       master_id AS id,
       list_transform(source_ids, lambda one: {
           'system': 'https://hospital.example/ipp',
           'use': CASE WHEN one = master_id THEN 'usual' ELSE 'old' END,
           'value': one}) AS identifier,
       coalesce(valid_until >= DATE '2024-01-01', true) AS active,
       [{'use': 'official', 'family': birth_name, 'given': given_names},
        {'use': 'usual', 'family': usual_name, 'given': given_names}][1:1 + (usual_name IS NOT NULL)::INT] AS name,
       gender,
       birth_date::VARCHAR AS birthDate,
       death_date::VARCHAR AS deceasedDateTime,
       address,
       CASE WHEN opted_out IS NOT NULL
            THEN [{'url': 'https://hospital.example/opposition', 'valueBoolean': opted_out}] END AS extension
FROM master_records LEFT JOIN histories USING (master_id) LEFT JOIN latest_opt_out USING (master_id)
