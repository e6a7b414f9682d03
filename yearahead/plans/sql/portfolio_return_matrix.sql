WITH matrices AS (
    SELECT
        portfolio_id,
        date,
        list(stock ORDER BY slot, stock) AS stocks,
        list(ret ORDER BY slot, stock) AS rets
    FROM {{holdings}} JOIN {{return_panel}} USING (stock)
    GROUP BY portfolio_id, date
)
SELECT *
FROM matrices
WINDOW whole AS (PARTITION BY portfolio_id)
QUALIFY date >= min(date) FILTER (list_count(rets) > 0) OVER whole
    AND date <= max(date) FILTER (list_count(rets) > 0) OVER whole
