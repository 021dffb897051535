-- uses: opt_out_periods, master_records
WITH runs AS (
    SELECT *, lag(opted_out) OVER (PARTITION BY master_id ORDER BY start_date) AS objected_before
    FROM opt_out_periods SEMI JOIN master_records USING (master_id)),
months AS (
    SELECT date_trunc('month', start_date)::DATE AS month_start,
           count(*) FILTER (opted_out) AS n_new, count(*) FILTER (objected_before) AS n_withdrawn
    FROM runs WHERE opted_out OR objected_before GROUP BY ALL)
SELECT *, (sum(n_new - n_withdrawn) OVER (ORDER BY month_start))::BIGINT AS n_standing FROM months
