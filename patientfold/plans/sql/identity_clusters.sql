-- uses: id_redirects, master_records
WITH RECURSIVE
links AS (SELECT source_id AS one, target_id AS other FROM id_redirects
          UNION SELECT target_id, source_id FROM id_redirects),
reach AS (SELECT one AS source_id, one AS member FROM links
          UNION SELECT source_id, other FROM reach JOIN links ON one = member)
SELECT source_id, min(member) AS cluster_id, count(*) AS cluster_size, count(master_id) AS n_masters
FROM reach LEFT JOIN master_records ON master_id = member
GROUP BY source_id
