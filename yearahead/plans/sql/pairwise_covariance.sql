WITH held AS {{holdings}},
history AS {{train_returns}},
pairs AS (
    SELECT a.stock AS stock_a, b.stock AS stock_b, count(*) AS n_portfolios
    FROM held AS a JOIN held AS b USING (portfolio_id)
    WHERE a.stock < b.stock
    GROUP BY 1, 2
),
estimates AS (
    SELECT
        stock_a,
        stock_b,
        count(*) AS n,
        covar_samp(a.ret, b.ret) AS covariance,
        if(min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret), corr(a.ret, b.ret), NULL)
            AS correlation
    FROM pairs
    JOIN history AS a ON a.stock = stock_a
    JOIN history AS b ON b.stock = stock_b AND b.date = a.date
    GROUP BY stock_a, stock_b
)
SELECT pairs.*, coalesce(n, 0)::INT AS n_months, covariance, correlation
FROM pairs LEFT JOIN estimates USING (stock_a, stock_b)
