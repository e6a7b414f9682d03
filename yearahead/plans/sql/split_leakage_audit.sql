WITH repeated AS (
    SELECT panel.*, reported_at, unnest([6, 12, 24]) AS horizon
    FROM {{return_panel}} AS panel LEFT JOIN {{current_reports}} USING (stock, date)
),
judged AS (
    SELECT
        horizon,
        date,
        count(ret) OVER ahead = horizon AS labelled,
        max(reported_at) OVER ahead >= TIMESTAMPTZ '2023-02-15 00:00:00+00' AS hindsight
    FROM repeated
    WINDOW ahead AS (
        PARTITION BY horizon, stock ORDER BY date ROWS BETWEEN 1 FOLLOWING AND horizon FOLLOWING
    )
)
SELECT
    horizon,
    date,
    date + to_months(horizon) > DATE '2023-01-01' AS overlaps_test,
    count(*) FILTER (labelled) AS n_labelled,
    count(*) FILTER (labelled AND hindsight) AS n_hindsight
FROM judged
WHERE date BETWEEN DATE '2015-01-01' AND DATE '2022-01-01'
GROUP BY horizon, date
