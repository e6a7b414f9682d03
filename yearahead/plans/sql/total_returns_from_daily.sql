WITH month_ends AS (
    SELECT
        stock,
        date_trunc('month', trade_date)::DATE AS date,
        arg_max(raw_close * factor, trade_date) AS total,
        arg_max(raw_close * split_factor, trade_date) AS price
    FROM {{adjusted_quotes}}
    GROUP BY 1, 2
),
monthly AS (
    SELECT
        stock,
        date,
        total / lag(total) OVER months - 1 AS total_ret,
        price / lag(price) OVER months - 1 AS price_ret
    FROM month_ends
    WINDOW months AS (PARTITION BY stock ORDER BY date)
),
grid AS (
    SELECT
        stock,
        unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 MONTH) FROM monthly))::DATE
            AS date
    FROM (SELECT DISTINCT stock FROM monthly)
)
SELECT stock, date, total_ret, price_ret FROM grid LEFT JOIN monthly USING (stock, date)
