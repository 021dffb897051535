-- uses: duplicate_candidate_pairs
WITH RECURSIVE
rejected AS (
    SELECT least(trim(ipp_a, ' '), trim(ipp_b, ' ')) AS one, greatest(trim(ipp_a, ' '), trim(ipp_b, ' ')) AS other
    FROM identity_reviews WHERE NOT same_person AND one != other),
accepted AS (SELECT master_id_a AS one, master_id_b AS other FROM duplicate_candidate_pairs EXCEPT FROM rejected),
links AS (SELECT one, other FROM accepted UNION SELECT other, one FROM accepted),
reach AS (SELECT one AS source_id, one AS member FROM links
          UNION SELECT source_id, other FROM reach JOIN links ON one = member),
clusters AS (SELECT source_id, min(member) AS target_id, count(*) AS cluster_size FROM reach GROUP BY source_id)
SELECT *, target_id IN (SELECT a.target_id FROM rejected
                        JOIN clusters a ON a.source_id = one
                        JOIN clusters b ON b.source_id = other AND b.target_id = a.target_id) AS disputed
FROM clusters
WHERE source_id != target_id
