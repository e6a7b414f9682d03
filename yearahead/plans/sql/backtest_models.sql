WITH tested AS (SELECT * FROM {{forward_returns}} WHERE year(date) = 2023),
scores AS (
    SELECT
        model,
        count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM tested) AS coverage,
        avg((prediction - target) ^ 2) AS mse,
        avg(abs(prediction - target)) AS mae,
        avg(prediction - target) AS bias
    FROM {{candidate_forecasts}} JOIN tested USING (stock, date)
    GROUP BY model
)
SELECT
    *,
    model IN (SELECT model FROM scores WHERE coverage >= 0.5 ORDER BY mse, model LIMIT 1) AS chosen
FROM scores
