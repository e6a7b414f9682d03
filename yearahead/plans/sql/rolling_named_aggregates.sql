SELECT
    stock,
    date,
    CASE WHEN count(ret) OVER w3 = 3 THEN sum(ret) OVER w3 END AS sum_3,
    CASE WHEN count(ret) OVER w3 = 3 THEN var_samp(ret) OVER w3 END AS var_3,
    CASE WHEN count(ret) OVER w3 = 3 THEN median(ret) OVER w3 END AS median_3,
    sqrt(var_3) / sqrt(2) AS sem_3,
    CASE WHEN count(*) OVER w3 >= 2 THEN count(ret) OVER w3 END::INT AS count_3,
    CASE WHEN count(ret) OVER w6 = 6 THEN sum(ret) OVER w6 END AS sum_6,
    CASE WHEN count(ret) OVER w6 = 6 THEN var_samp(ret) OVER w6 END AS var_6,
    CASE WHEN count(ret) OVER w6 = 6 THEN median(ret) OVER w6 END AS median_6,
    sqrt(var_6) / sqrt(5) AS sem_6,
    CASE WHEN count(*) OVER w6 >= 5 THEN count(ret) OVER w6 END::INT AS count_6,
    CASE WHEN count(ret) OVER w12 = 12 THEN sum(ret) OVER w12 END AS sum_12,
    CASE WHEN count(ret) OVER w12 = 12 THEN var_samp(ret) OVER w12 END AS var_12,
    CASE WHEN count(ret) OVER w12 = 12 THEN median(ret) OVER w12 END AS median_12,
    sqrt(var_12) / sqrt(11) AS sem_12,
    CASE WHEN count(*) OVER w12 >= 11 THEN count(ret) OVER w12 END::INT AS count_12
FROM {{return_panel}}
WINDOW
    w3 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    w6 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    w12 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
