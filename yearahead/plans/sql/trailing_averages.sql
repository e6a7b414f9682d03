SELECT
    stock,
    date,
    CASE WHEN count(ret) OVER w12 = 12 THEN (1 + avg(ret) OVER w12) ^ 12 - 1 END AS avg_12,
    CASE WHEN count(ret) OVER w24 = 24 THEN (1 + avg(ret) OVER w24) ^ 12 - 1 END AS avg_24,
    CASE WHEN count(ret) OVER w36 = 36 THEN (1 + avg(ret) OVER w36) ^ 12 - 1 END AS avg_36,
    CASE WHEN count(ret) OVER w60 = 60 THEN (1 + avg(ret) OVER w60) ^ 12 - 1 END AS avg_60
FROM {{return_panel}}
WINDOW
    w12 AS (PARTITION BY stock ORDER BY date ROWS 11 PRECEDING),
    w24 AS (PARTITION BY stock ORDER BY date ROWS 23 PRECEDING),
    w36 AS (PARTITION BY stock ORDER BY date ROWS 35 PRECEDING),
    w60 AS (PARTITION BY stock ORDER BY date ROWS 59 PRECEDING)
