WITH filled AS (
    SELECT
        *,
        last_value(adj_close IGNORE NULLS) OVER (PARTITION BY stock ORDER BY ts) AS filled_close
    FROM {{price_scan}}
)
SELECT
    stock,
    ts,
    filled_close,
    adj_close IS NULL AND filled_close IS NOT NULL AS was_filled,
    filled_close / nullif(lag(filled_close) OVER (PARTITION BY stock ORDER BY ts), 0) - 1 AS ret
FROM filled
