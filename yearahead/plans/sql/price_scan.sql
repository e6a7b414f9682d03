WITH latest AS (
    SELECT *
    FROM price_bars
    WHERE stock IN (SELECT stock FROM universe)
    QUALIFY row_number() OVER (PARTITION BY stock, ts ORDER BY fetched_at DESC, bar_id DESC) = 1
)
SELECT
    stock,
    timezone('UTC', ts) AS ts,
    timezone(coalesce(zones.name, 'UTC'), latest.ts) AS local_ts,
    CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close
FROM latest
LEFT JOIN pg_timezone_names() AS zones ON zones.name = latest.tz
WHERE local_ts >= TIMESTAMP '2014-01-01'
