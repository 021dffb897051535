-- uses: distinct_messages
WITH answers AS (
    SELECT $trimmed(ipp) AS answer_id, sent_at AS answered_at
    FROM distinct_messages WHERE extract_name = 'opposition_recherche' AND ($answer(opposition)) IS NOT NULL)
SELECT message_id, $trimmed(ipp) AS source_id, sent_at
FROM distinct_messages
ANTI JOIN answers ON answer_id = $trimmed(ipp) AND answered_at BETWEEN sent_at AND sent_at + INTERVAL 24 HOUR
WHERE extract_name = 'patients' AND $trimmed(ipp) IS NOT NULL
