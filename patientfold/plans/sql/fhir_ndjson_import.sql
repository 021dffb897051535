-- uses: external_documents
WITH kept AS (
    SELECT *,
           list_filter(json_extract(doc, '$.name[*]'), lambda n: json_extract_string(n, 'use') = 'official')[1] AS name,
           list_filter(json_extract(doc, '$.address[*]'), lambda a: json_extract_string(a, 'use') = 'home')[1] AS home,
           list_filter(json_extract(doc, '$.extension[*]'),
                       lambda e: json_extract_string(e, 'url') LIKE '%/opposition')[1] AS answer,
           json_extract_string(doc, 'birthDate') AS born
    FROM external_documents
    WHERE json_extract_string(doc, 'resourceType') = 'Patient' AND id != ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1)
SELECT id, line_id,
       json_extract_string(name, 'family') AS family,
       json_extract(name, 'given')::VARCHAR[] AS given_names,
       json_extract_string(doc, 'gender') AS gender,
       CASE WHEN born LIKE '____-__-__' THEN $date(born) END AS birth_date,
       json_extract_string(home, 'city') AS city,
       json_extract_string(home, 'postalCode') AS postal_code,
       coalesce(json_array_length(doc, 'identifier'), 0)::INT AS n_identifiers,
       json_extract_string(answer, 'valueBoolean')::BOOLEAN AS opted_out
FROM kept
