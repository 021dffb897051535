SELECT line_id,
       CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\s*\{') THEN json_text::JSON END AS doc,
       CASE WHEN json_type(doc, 'id') = 'VARCHAR' THEN json_extract_string(doc, 'id') END AS id
FROM external_resources
