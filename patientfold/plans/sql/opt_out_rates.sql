-- uses: master_records, latest_opt_out
SELECT coalesce(gender, 'all') AS gender, coalesce(born, 'all') AS birth_decade,
       count(*) AS n_patients, count(opted_out) AS n_answered, count(*) FILTER (opted_out) AS n_opted_out,
       n_opted_out / nullif(n_answered, 0) AS opt_out_rate
FROM (SELECT gender, coalesce((year(birth_date) // 10 * 10)::VARCHAR, 'unknown') AS born, opted_out
      FROM master_records LEFT JOIN latest_opt_out USING (master_id))
GROUP BY CUBE (gender, born)
