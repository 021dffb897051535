-- uses: answer_rows
SELECT source_id, opted_out, recorded_on FROM answer_rows
