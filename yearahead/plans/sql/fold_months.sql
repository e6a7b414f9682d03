WITH months AS (
    SELECT date, row_number() OVER (ORDER BY date) AS i, count(*) OVER () AS n
    FROM (SELECT DISTINCT date FROM {{return_panel}})
    WHERE date BETWEEN DATE '2015-01-01' AND DATE '2022-01-01'
)
SELECT
    gap,
    fold,
    date,
    CASE
        WHEN i <= n - (4 - fold) * (n // 4) - gap THEN 'fit'
        WHEN i > n - (4 - fold) * (n // 4) AND i <= n - (3 - fold) * (n // 4) THEN 'validate'
    END AS role
FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM (SELECT *, unnest([0, 11]) AS gap FROM months))
WHERE role IS NOT NULL
