WITH panel AS (SELECT *, avg(ret) OVER (PARTITION BY date) AS market FROM {{return_panel}}),
growth AS {{trailing_growth}}
SELECT
    stock,
    date,
    ret - market AS excess_ret,
    CASE
        WHEN count(ret) OVER recent = 36 AND min(market) OVER recent < max(market) OVER recent
            THEN regr_slope(ret, market) OVER recent
    END AS beta,
    (growth_12 - avg(growth_12) OVER peers) / nullif(stddev_samp(growth_12) OVER peers, 0)
        AS momentum_z
FROM panel JOIN growth USING (stock, date)
WINDOW recent AS (PARTITION BY stock ORDER BY date ROWS 35 PRECEDING), peers AS (PARTITION BY date)
