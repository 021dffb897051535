-- uses: distinct_messages
SELECT message_id,
       CASE WHEN extract_name IN ('patients', 'identifiants_ipp', 'adresses', 'opposition_recherche')
                 AND $trimmed(ipp) IS NOT NULL THEN extract_name ELSE 'quarantine' END AS destination,
       $trimmed(ipp) AS source_id,
       received_at::DATE AS received_on
FROM distinct_messages
