-- uses: raw_values
SELECT column_name,
       CASE WHEN $trimmed(raw_value) IS NULL THEN 'missing'
            WHEN raw_value = strftime(parsed, '%Y-%m-%d') THEN 'yyyy-MM-dd'
            WHEN raw_value = strftime(parsed, '%Y/%m/%d') THEN 'yyyy/MM/dd'
            WHEN raw_value = strftime(parsed, '%d/%m/%Y') THEN 'dd/MM/yyyy'
            WHEN raw_value = strftime(parsed, '%d-%m-%Y') THEN 'dd-MM-yyyy'
            ELSE 'unreadable' END AS pattern,
       count(*) AS n_rows, min(parsed) AS min_date, max(parsed) AS max_date
FROM (SELECT *, $date(raw_value) AS parsed FROM raw_values WHERE starts_with(column_name, 'date_'))
GROUP BY ALL
