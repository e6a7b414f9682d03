-- The default features of a dense relation `panel` (stock, date, ret), which the caller defines.
WITH lagged AS (
    SELECT *, lag(ret, 1) OVER months AS lag_1, lag(ret, 3) OVER months AS lag_3
    FROM panel
    WINDOW months AS (PARTITION BY stock ORDER BY date)
)
SELECT
    stock,
    date,
    ret AS target_today,
    ret - lag(ret, 4) OVER (PARTITION BY stock ORDER BY date) AS trend_3,
    CASE WHEN count(ret) OVER w3 = 3 THEN avg(ret) OVER w3 END AS mean_3,
    CASE WHEN count(ret) OVER w3 = 3 THEN min(ret) OVER w3 END AS min_3,
    CASE WHEN count(ret) OVER w3 = 3 THEN max(ret) OVER w3 END AS max_3,
    (min_3 < max_3)::INT * stddev_samp(ret) OVER w3 AS std_3,
    CASE
        WHEN count(lag_1) OVER w3 = 3 AND min(lag_1) OVER w3 < max(lag_1) OVER w3
            AND min_3 < max_3 THEN corr(ret, lag_1) OVER w3
    END AS autocorr_3_lag_1,
    CASE
        WHEN count(lag_3) OVER w3 = 3 AND min(lag_3) OVER w3 < max(lag_3) OVER w3
            AND min_3 < max_3 THEN corr(ret, lag_3) OVER w3
    END AS autocorr_3_lag_3,
    ret - lag(ret, 7) OVER (PARTITION BY stock ORDER BY date) AS trend_6,
    CASE WHEN count(ret) OVER w6 = 6 THEN avg(ret) OVER w6 END AS mean_6,
    CASE WHEN count(ret) OVER w6 = 6 THEN min(ret) OVER w6 END AS min_6,
    CASE WHEN count(ret) OVER w6 = 6 THEN max(ret) OVER w6 END AS max_6,
    (min_6 < max_6)::INT * stddev_samp(ret) OVER w6 AS std_6,
    CASE
        WHEN count(lag_1) OVER w6 = 6 AND min(lag_1) OVER w6 < max(lag_1) OVER w6
            AND min_6 < max_6 THEN corr(ret, lag_1) OVER w6
    END AS autocorr_6_lag_1,
    CASE
        WHEN count(lag_3) OVER w6 = 6 AND min(lag_3) OVER w6 < max(lag_3) OVER w6
            AND min_6 < max_6 THEN corr(ret, lag_3) OVER w6
    END AS autocorr_6_lag_3,
    ret - lag(ret, 13) OVER (PARTITION BY stock ORDER BY date) AS trend_12,
    CASE WHEN count(ret) OVER w12 = 12 THEN avg(ret) OVER w12 END AS mean_12,
    CASE WHEN count(ret) OVER w12 = 12 THEN min(ret) OVER w12 END AS min_12,
    CASE WHEN count(ret) OVER w12 = 12 THEN max(ret) OVER w12 END AS max_12,
    (min_12 < max_12)::INT * stddev_samp(ret) OVER w12 AS std_12,
    CASE
        WHEN count(lag_1) OVER w12 = 12 AND min(lag_1) OVER w12 < max(lag_1) OVER w12
            AND min_12 < max_12 THEN corr(ret, lag_1) OVER w12
    END AS autocorr_12_lag_1,
    CASE
        WHEN count(lag_3) OVER w12 = 12 AND min(lag_3) OVER w12 < max(lag_3) OVER w12
            AND min_12 < max_12 THEN corr(ret, lag_3) OVER w12
    END AS autocorr_12_lag_3
FROM lagged
WINDOW
    w3 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    w6 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
    w12 AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
