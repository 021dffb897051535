-- uses: resolved_answers, master_records, latest_opt_out
WITH explicit AS (
    SELECT * FROM clean_opt_outs WHERE source_id IS NOT NULL AND opted_out IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY recorded_on DESC NULLS LAST, opted_out DESC) = 1),
published AS (
    SELECT source_id, latest_opt_out.opted_out
    FROM resolved_answers JOIN master_records USING (master_id) JOIN latest_opt_out USING (master_id))
SELECT source_id, recorded_on,
       CASE WHEN source_id IN (SELECT source_id FROM published) THEN 'hidden_by_blank' ELSE 'no_patient' END AS reason
FROM explicit
WHERE opted_out AND source_id NOT IN (SELECT source_id FROM published WHERE opted_out IS NOT NULL)
