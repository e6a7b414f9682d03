WITH reports AS {{current_reports}},
grid AS (
    SELECT
        stock,
        unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 MONTH) FROM reports))::DATE
            AS date
    FROM (SELECT DISTINCT stock FROM reports)
)
SELECT stock, date, ret, coalesce(n_reports, 0) AS n_reports
FROM grid LEFT JOIN reports USING (stock, date)
