-- uses: id_redirects
WITH RECURSIVE
steps AS (
    SELECT source_id, min(target_id) AS target_id, count(*) > 1 AS forks
    FROM id_redirects WHERE source_id != target_id GROUP BY source_id),
walks AS (
    SELECT source_id, source_id AS reached, []::VARCHAR[] AS visited FROM steps
    UNION ALL
    SELECT w.source_id, s.target_id, list_append(w.visited, w.reached)
    FROM walks w JOIN steps s ON s.source_id = w.reached
    WHERE NOT s.forks AND NOT list_contains(w.visited, w.reached))
SELECT w.source_id,
       CASE WHEN s.source_id IS NULL THEN 'resolved' WHEN s.forks THEN 'ambiguous' ELSE 'cycle' END AS status,
       CASE WHEN s.source_id IS NULL THEN w.reached END AS master_id,
       CASE WHEN s.source_id IS NULL THEN len(w.visited)::INT END AS hops
FROM walks w LEFT JOIN steps s ON s.source_id = w.reached
QUALIFY row_number() OVER (PARTITION BY w.source_id ORDER BY len(w.visited) DESC) = 1
