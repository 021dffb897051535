-- uses: raw_values
SELECT extract_name, column_name,
       count(*) AS n_rows,
       count(*) - count(raw_value) AS n_null,
       count(*) FILTER (regexp_full_match(raw_value, ' *')) AS n_blank,
       count(*) FILTER (regexp_matches(raw_value, '^ | $') AND NOT regexp_full_match(raw_value, ' *')) AS n_padded,
       count(DISTINCT raw_value) AS n_distinct,
       max(length(raw_value))::INT AS max_length
FROM raw_values
GROUP BY ALL
