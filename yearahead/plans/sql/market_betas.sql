WITH history AS (SELECT *, avg(ret) OVER (PARTITION BY date) AS market FROM {{train_returns}}),
fitted AS (
    SELECT
        stock,
        if(min(market) < max(market), regr_intercept(ret, market), NULL) AS alpha,
        if(min(market) < max(market), regr_slope(ret, market), NULL) AS beta
    FROM history
    WHERE n_returns >= 24
    GROUP BY stock
)
SELECT
    stock,
    count(*)::INT AS n_months,
    alpha,
    beta,
    sum((ret - alpha - beta * market) ^ 2) / (count(*) - 2) AS resid_var
FROM history JOIN fitted USING (stock)
GROUP BY stock, alpha, beta
