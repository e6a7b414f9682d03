-- Every named statistic of the w returns before each row, for each w in the caller's `sizes`.
WITH repeated AS (
    SELECT *, unnest((SELECT list(DISTINCT w) FROM sizes)) AS w FROM {{return_panel}}
),
framed AS (
    SELECT
        *,
        lag(ret) OVER (PARTITION BY w, stock ORDER BY date) AS lag_1,
        ret - lag(ret, w + 1) OVER (PARTITION BY w, stock ORDER BY date) AS trend,
        CASE WHEN count(*) OVER past >= w - 1 THEN count(ret) OVER past END AS n_known,
        CASE WHEN count(ret) OVER past = w THEN list(ret) OVER past END AS rets
    FROM repeated
    WINDOW past AS (PARTITION BY w, stock ORDER BY date ROWS BETWEEN w PRECEDING AND 1 PRECEDING)
),
moments AS (
    SELECT
        *,
        list_min(rets) = list_max(rets) AS flat,
        list_avg([(r - centre) ^ 2 FOR r IN rets]) AS m2,
        list_avg([(r - centre) ^ 3 FOR r IN rets]) AS m3,
        list_avg([(r - centre) ^ 4 FOR r IN rets]) AS m4
    FROM (SELECT *, list_avg(rets) AS centre FROM framed)
)
SELECT
    stock,
    date,
    w,
    rets,
    lag_1,
    trend,
    centre AS "mean",
    list_min(rets) AS "min",
    list_max(rets) AS "max",
    list_sum(rets) AS "sum",
    CASE WHEN w >= 2 THEN if(flat, 0, m2 * w / (w - 1)) END AS "var",
    sqrt("var") AS "std",
    sqrt("var" / (w - 1)) AS "sem",
    list_median(rets) AS "median",
    n_known::DOUBLE AS "count",
    CASE
        WHEN w < 3 THEN NULL
        WHEN flat THEN 0
        WHEN m2 > 1e-14 THEN m3 / m2 ^ 1.5 * sqrt(w * (w - 1)) / (w - 2)
    END AS "skew",
    CASE
        WHEN w < 4 THEN NULL
        WHEN flat THEN -3
        WHEN m2 > 1e-14 THEN ((w + 1) * (m4 / m2 ^ 2 - 3) + 6) * (w - 1) / ((w - 2) * (w - 3))
    END AS "kurt",
    len([r FOR r IN rets IF r < lag_1]) + (len([r FOR r IN rets IF r = lag_1]) + 1) / 2 AS "rank"
FROM moments
