WITH tested AS (
    SELECT *, count(*) OVER (PARTITION BY stock) AS n_rows
    FROM {{forward_returns}}
    WHERE year(date) = 2023
),
competing AS (
    SELECT stock, model, n_rows, avg((prediction - target) ^ 2) AS mse
    FROM {{candidate_forecasts}} JOIN tested USING (stock, date)
    GROUP BY stock, model, n_rows
    HAVING count(*) = n_rows
)
SELECT
    stock,
    model,
    n_rows::INT AS n_rows,
    (count(*) OVER (PARTITION BY stock))::INT AS n_candidates,
    mse
FROM competing
QUALIFY row_number() OVER (PARTITION BY stock ORDER BY round(mse, 12), model) = 1
