-- uses: external_documents
WITH parsed AS (
    SELECT *, json_extract_string(doc, 'gender') AS gender, json_extract_string(doc, 'birthDate') AS born
    FROM external_documents WHERE doc IS NOT NULL)
SELECT line_id, 'malformed' AS rule FROM external_documents WHERE doc IS NULL
UNION SELECT line_id, 'wrong_type' FROM parsed WHERE json_extract_string(doc, 'resourceType') IS DISTINCT FROM 'Patient'
UNION SELECT line_id, 'bad_id' FROM parsed WHERE regexp_full_match(id, '[A-Za-z0-9.-]{1,64}') IS NOT TRUE
UNION SELECT line_id, 'duplicate_id' FROM parsed WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) > 1
UNION SELECT line_id, 'bad_gender' FROM parsed WHERE gender NOT IN ('male', 'female', 'other', 'unknown')
UNION SELECT line_id, 'bad_birth_date' FROM parsed
      WHERE born IS NOT NULL AND NOT (
          json_type(doc, 'birthDate') = 'VARCHAR' AND regexp_full_match(born, '\d{4}(-\d\d){0,2}')
          AND born NOT LIKE '0000%' AND try_cast(left(born || '-01-01', 10) AS DATE) IS NOT NULL)
UNION SELECT line_id, 'empty_element' FROM parsed, json_tree(doc) node
      WHERE node.fullkey != '$' AND (node.type = 'NULL' OR node.value::VARCHAR IN ('""', '[]', '{}'))
UNION SELECT line_id, 'period_reversed'
      FROM (SELECT line_id, unnest(json_extract(doc, '$.address[*].period')) AS period FROM parsed)
      WHERE json_extract_string(period, 'start') > json_extract_string(period, 'end')
