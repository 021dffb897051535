-- uses: distinct_messages, id_redirects
WITH streamed AS (
    SELECT ipp, opposition, date_recueil FROM distinct_messages WHERE extract_name = 'opposition_recherche'),
all_answers AS (SELECT ipp, opposition, date_recueil FROM opposition_recherche UNION ALL FROM streamed),
latest AS (WITH opposition_recherche AS (FROM all_answers) SELECT * FROM ($statement(latest_opt_out))),
counts AS (
    SELECT coalesce(target_id, $trimmed(ipp)) AS master_id, count(*) AS n
    FROM streamed LEFT JOIN id_redirects ON source_id = $trimmed(ipp) GROUP BY ALL)
SELECT master_id, opted_out, recorded_on, coalesce(n, 0) AS n_messages FROM latest LEFT JOIN counts USING (master_id)
