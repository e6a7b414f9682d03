SELECT stock, date, product(1 + ret) OVER ahead - 1 AS target
FROM {{return_panel}}
WINDOW ahead AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING)
QUALIFY count(ret) OVER ahead = 12
