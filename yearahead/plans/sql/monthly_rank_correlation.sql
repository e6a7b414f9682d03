WITH paired AS (
    SELECT model_name, date, predicted, round(target, 9) AS realised
    FROM {{current_forecasts}} JOIN {{forward_returns}} USING (stock, date)
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_predicted + count(*) OVER by_predicted) / 2 AS x,
        (rank() OVER by_realised + count(*) OVER by_realised) / 2 AS y
    FROM paired
    WINDOW
        by_predicted AS (PARTITION BY model_name, date ORDER BY predicted),
        by_realised AS (PARTITION BY model_name, date ORDER BY realised)
)
SELECT
    model_name,
    date,
    count(*) AS n_stocks,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rank_corr,
    avg(((predicted > 0) = (realised > 0))::INT) AS hit_rate
FROM ranked
GROUP BY model_name, date
