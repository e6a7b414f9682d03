WITH numbered AS (
    SELECT
        *,
        count(ret) OVER (PARTITION BY stock ORDER BY date) AS stretch,
        date = min(date) OVER () AS is_first,
        date = max(date) OVER () AS is_last
    FROM {{return_panel}}
)
SELECT
    stock,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*)::INT AS n_months,
    CASE
        WHEN bool_or(is_first) AND bool_or(is_last) THEN 'all'
        WHEN bool_or(is_first) THEN 'leading'
        WHEN bool_or(is_last) THEN 'trailing'
        ELSE 'inner'
    END AS kind
FROM numbered
WHERE ret IS NULL
GROUP BY stock, stretch
