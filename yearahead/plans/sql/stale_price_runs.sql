WITH numbered AS (
    SELECT *, sum((ret IS DISTINCT FROM 0)::INT) OVER (PARTITION BY stock ORDER BY ts) AS run
    FROM {{bar_returns}}
)
SELECT
    stock,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS n_bars,
    count(*) FILTER (was_filled) AS n_filled,
    max(filled_close) AS stale_close
FROM numbered
WHERE ret = 0
GROUP BY stock, run
HAVING count(*) >= 3
