WITH wanted AS (
    SELECT *, (as_of - to_months(unnest(range(16))::INT))::DATE AS date
    FROM (
        SELECT
            stock,
            unnest(generate_series(DATE '2023-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)) AS as_of
        FROM (SELECT DISTINCT stock FROM stock_returns)
    )
),
panel AS (
    SELECT
        {'ticker': wanted.stock, 'as_of': as_of} AS stock,
        date,
        CASE WHEN isfinite(ret) THEN ret END AS ret
    FROM wanted
    LEFT JOIN stock_returns AS report
        ON report.stock = wanted.stock
        AND date_trunc('month', ret_date) = date
        AND timezone('UTC', reported_at) < as_of + INTERVAL 1 MONTH + INTERVAL 14 DAY
    QUALIFY row_number() OVER (
        PARTITION BY wanted.stock, as_of, date ORDER BY reported_at DESC, report_id DESC
    ) = 1
)
SELECT * REPLACE (stock.ticker AS stock) FROM {{panel_features}} WHERE date = stock.as_of
