-- uses: fhir_ndjson_import, master_records, latest_opt_out
WITH own AS MATERIALIZED (
    SELECT master_id, birth_date, opted_out, $match_key(given_names[1]) AS given,
           $match_key(birth_name) AS birth_key, $match_key(usual_name) AS usual_key
    FROM master_records LEFT JOIN latest_opt_out USING (master_id)),
candidates AS (
    SELECT e.id, p.master_id, e.opted_out != p.opted_out AS disagrees
    FROM fhir_ndjson_import e JOIN own p ON p.birth_date = e.birth_date AND p.given = $match_key(e.given_names[1])
    WHERE $match_key(e.family) IN (p.birth_key, p.usual_key))
SELECT id AS external_id,
       CASE count(master_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       CASE WHEN count(master_id) = 1 THEN min(master_id) END AS master_id,
       count(master_id) AS n_candidates,
       count(master_id) = 1 AND bool_or(disagrees) IS TRUE AS opt_out_conflict
FROM fhir_ndjson_import LEFT JOIN candidates USING (id)
GROUP BY id
