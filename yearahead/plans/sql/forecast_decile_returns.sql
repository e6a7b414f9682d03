WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY model_name, date ORDER BY predicted, stock) AS i,
        count(*) OVER (PARTITION BY model_name, date) AS n
    FROM {{current_forecasts}}
)
SELECT
    model_name,
    date,
    (10 * (i - 1) // n + 1)::INT AS decile,
    count(*) AS n_stocks,
    avg(predicted) AS mean_predicted,
    count(target) AS n_labelled,
    avg(target) AS mean_target
FROM numbered LEFT JOIN {{forward_returns}} USING (stock, date)
GROUP BY 1, 2, 3
