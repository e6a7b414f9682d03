WITH dated AS (SELECT *, date_trunc('month', ret_date)::DATE AS date FROM stock_returns)
SELECT
    stock,
    date,
    CASE WHEN isfinite(ret) THEN ret END AS ret,
    reported_at,
    count(DISTINCT report_id) OVER (PARTITION BY stock, date) AS n_reports
FROM dated
QUALIFY row_number() OVER (PARTITION BY stock, date ORDER BY reported_at DESC, report_id DESC) = 1
