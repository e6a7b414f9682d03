SELECT
    portfolio_id,
    stock,
    min(slot) AS slot,
    count(*) OVER (PARTITION BY portfolio_id) AS n_members
FROM portfolio_members
WHERE stock IN (SELECT stock FROM stock_returns)
GROUP BY portfolio_id, stock
