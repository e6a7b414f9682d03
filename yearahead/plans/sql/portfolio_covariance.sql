WITH history AS (SELECT * FROM {{train_returns}} WHERE n_returns >= 24),
assets AS (
    SELECT portfolio_id, stock, count(*) OVER (PARTITION BY portfolio_id) AS n_assets
    FROM {{holdings}}
    WHERE stock IN (SELECT stock FROM history)
),
common AS (
    SELECT *
    FROM assets JOIN history USING (stock)
    QUALIFY count(*) OVER (PARTITION BY portfolio_id, date) = n_assets
)
SELECT
    a.portfolio_id,
    a.stock AS stock_a,
    b.stock AS stock_b,
    count(x.date)::INT AS n_months,
    12 * covar_samp(x.ret, y.ret) AS covariance
FROM assets AS a
JOIN assets AS b ON b.portfolio_id = a.portfolio_id AND a.stock <= b.stock
LEFT JOIN common AS x ON x.portfolio_id = a.portfolio_id AND x.stock = a.stock
LEFT JOIN common AS y ON y.portfolio_id = b.portfolio_id AND y.stock = b.stock AND y.date = x.date
GROUP BY 1, 2, 3
