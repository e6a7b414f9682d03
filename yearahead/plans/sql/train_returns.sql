SELECT stock, date, ret, count(*) OVER (PARTITION BY stock) AS n_returns
FROM {{current_reports}}
WHERE ret IS NOT NULL AND date BETWEEN DATE '2015-01-01' AND DATE '2022-01-01'
