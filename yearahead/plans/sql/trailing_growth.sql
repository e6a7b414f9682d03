SELECT
    stock,
    date,
    CASE WHEN count(ret) OVER w3 = 3 THEN product(1 + ret) OVER w3 END AS growth_3,
    CASE WHEN count(ret) OVER w6 = 6 THEN product(1 + ret) OVER w6 END AS growth_6,
    CASE WHEN count(ret) OVER w12 = 12 THEN product(1 + ret) OVER w12 END AS growth_12
FROM {{return_panel}}
WINDOW
    w3 AS (PARTITION BY stock ORDER BY date ROWS 2 PRECEDING),
    w6 AS (PARTITION BY stock ORDER BY date ROWS 5 PRECEDING),
    w12 AS (PARTITION BY stock ORDER BY date ROWS 11 PRECEDING)
