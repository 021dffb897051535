-- uses: distinct_messages, id_redirects, address_timeline
WITH streamed AS (SELECT * FROM distinct_messages WHERE extract_name = 'adresses'),
all_addresses AS (SELECT * FROM adresses UNION ALL BY NAME FROM streamed),
later AS (WITH adresses AS (FROM all_addresses) SELECT * FROM ($statement(address_timeline)) WHERE address_rank = 1)
SELECT n.master_id, n.line, n.postal_code, n.city, n.country, n.start_date, n.end_date,
       o.master_id IS NULL OR n.line IS DISTINCT FROM o.line OR n.postal_code IS DISTINCT FROM o.postal_code
           OR n.city IS DISTINCT FROM o.city AS moved
FROM later n LEFT JOIN (SELECT * FROM address_timeline WHERE address_rank = 1) o ON o.master_id = n.master_id
WHERE n.master_id IN (SELECT coalesce(target_id, $trimmed(ipp))
                      FROM streamed LEFT JOIN id_redirects ON source_id = $trimmed(ipp))
