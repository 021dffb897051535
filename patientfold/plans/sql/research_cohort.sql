-- uses: master_records, resolved_answers
WITH deciding AS (
    SELECT * FROM resolved_answers WHERE opted_out IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY recorded_on DESC NULLS LAST, opted_out DESC) = 1)
SELECT master_id, source_ids, CASE WHEN NOT opted_out THEN 'no_objection' ELSE 'no_answer' END AS basis, recorded_on
FROM master_records LEFT JOIN deciding USING (master_id)
WHERE opted_out IS NOT TRUE
