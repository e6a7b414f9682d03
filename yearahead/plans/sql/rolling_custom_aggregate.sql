WITH sizes AS (SELECT unnest([3, 6, 12]) AS w),
paths AS (
    SELECT *, [list_product([1 + r FOR r IN rets[:i]]) FOR i IN range(1, len(rets) + 1)] AS wealth
    FROM {{window_statistics}}
),
applied AS (
    SELECT
        *,
        "max" - "min" AS spread,
        list_max([
            1 - wealth[i] / greatest(1, list_max(wealth[:i])) FOR i IN range(1, len(wealth) + 1)
        ]) AS drawdown
    FROM paths
)
SELECT
    stock,
    date,
    max(spread) FILTER (w = 3) AS spread_3,
    max(drawdown) FILTER (w = 3) AS drawdown_3,
    max(spread) FILTER (w = 6) AS spread_6,
    max(drawdown) FILTER (w = 6) AS drawdown_6,
    max(spread) FILTER (w = 12) AS spread_12,
    max(drawdown) FILTER (w = 12) AS drawdown_12
FROM applied
GROUP BY stock, date
