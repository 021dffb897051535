-- uses: research_cohort, duplicate_merge_proposals, id_redirects, clean_opt_outs
WITH RECURSIVE
pairs AS (FROM id_redirects UNION SELECT source_id, target_id FROM duplicate_merge_proposals),
links AS (SELECT source_id AS one, target_id AS other FROM pairs UNION SELECT target_id, source_id FROM pairs),
reach AS (SELECT master_id, master_id AS member FROM research_cohort
          UNION SELECT master_id, other FROM reach JOIN links ON one = member)
SELECT master_id, source_id AS objecting_id, recorded_on
FROM reach JOIN clean_opt_outs ON source_id = member
WHERE opted_out IS NOT NULL
QUALIFY opted_out AND row_number() OVER (
    PARTITION BY master_id ORDER BY recorded_on DESC NULLS LAST, opted_out DESC, source_id DESC) = 1
