WITH months AS (
    SELECT stock, date, target, date + INTERVAL 12 MONTH <= max(date) OVER () AS considered
    FROM {{return_panel}} LEFT JOIN {{forward_returns}} USING (stock, date)
),
counted AS (
    SELECT *, n_members - count(target) OVER (PARTITION BY portfolio_id, date) AS n_lacking
    FROM {{holdings}} JOIN months USING (stock)
)
SELECT
    portfolio_id,
    stock,
    count(*) FILTER (considered AND n_lacking = 0) AS n_complete,
    count(*) FILTER (considered AND target IS NULL) AS n_unlabelled,
    count(*) FILTER (considered AND target IS NULL AND n_lacking = 1) AS n_sole
FROM counted
GROUP BY portfolio_id, stock
