-- uses: resolved_answers
SELECT master_id, opted_out, recorded_on
FROM resolved_answers
QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY recorded_on DESC NULLS LAST, opted_out DESC NULLS LAST) = 1
