-- uses: distinct_messages, id_redirects
SELECT message_id, target_id, source_id, extract_name, sent_at
FROM distinct_messages JOIN id_redirects ON source_id = $trimmed(ipp)
WHERE extract_name IN ('patients', 'adresses', 'opposition_recherche') AND target_id != source_id
