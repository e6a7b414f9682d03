SELECT portfolio_id, stock, date, target
FROM {{holdings}} JOIN {{forward_returns}} USING (stock)
QUALIFY count(*) OVER (PARTITION BY portfolio_id, date) = n_members
