WITH sizes AS (SELECT unnest([6, 12]) AS w)
SELECT
    stock,
    date,
    lag_1,
    max("skew") FILTER (w = 6) AS skew_6,
    max("kurt") FILTER (w = 6) AS kurt_6,
    max("rank") FILTER (w = 6) AS rank_6,
    max("skew") FILTER (w = 12) AS skew_12,
    max("kurt") FILTER (w = 12) AS kurt_12,
    max("rank") FILTER (w = 12) AS rank_12
FROM {{window_statistics}}
GROUP BY stock, date, lag_1
