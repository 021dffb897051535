WITH split AS (
    SELECT record_id, extract_name, csv_text,
           CASE extract_name WHEN 'patients' THEN 9 WHEN 'identifiants_ipp' THEN 4 WHEN 'adresses' THEN 8
                             WHEN 'opposition_recherche' THEN 3 END AS n_expected,
           list_transform(regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                          lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           ) AS found
    FROM raw_csv_records)
SELECT record_id, extract_name,
       CASE WHEN n_expected IS NULL THEN 'unknown_extract'
            WHEN coalesce(csv_text, '') = '' THEN 'empty'
            WHEN NOT regexp_full_match(',' || csv_text, '(,("([^"]|"")*"|[^,"\r\n]*))+') THEN 'bad_quoting'
            WHEN len(found) != n_expected THEN 'field_count'
            WHEN found[1] = 'ipp' THEN 'header'
            ELSE 'loaded' END AS status,
       CASE WHEN status = 'loaded' THEN found[1:8] END AS fields
FROM split
