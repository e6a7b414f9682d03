WITH counted AS (
    SELECT
        *,
        count(ret) OVER ahead AS n_known,
        count(*) OVER ahead AS n_ahead
    FROM {{return_panel}}
    WINDOW ahead AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING)
)
SELECT
    stock,
    date,
    ret AS target_today,
    CASE WHEN n_ahead < 12 THEN 'future' ELSE 'gap' END AS reason,
    n_known::INT AS n_known,
    date = max(date) OVER (PARTITION BY stock) AS is_forecast_row
FROM counted
WHERE n_known < 12
