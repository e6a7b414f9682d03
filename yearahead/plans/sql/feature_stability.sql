WITH observed AS {{feature_values}},
paired AS (
    SELECT * FROM observed WHERE split = 'train' AND value IS NOT NULL AND target IS NOT NULL
),
periods AS (
    SELECT feature, value, target, 0 AS fold FROM paired
    UNION ALL
    SELECT feature, value, target, fold
    FROM paired JOIN {{fold_months}} USING (date)
    WHERE gap = 0 AND role = 'validate'
),
correlated AS (
    SELECT
        feature,
        fold,
        count(*) AS n,
        if(min(value) < max(value) AND min(target) < max(target), corr(value, target), NULL) AS r
    FROM periods
    GROUP BY feature, fold
)
SELECT
    feature,
    coalesce(max(n), 0) AS n_rows,
    max(r) FILTER (fold = 0) AS corr_all,
    max(r) FILTER (fold = 1) AS corr_1,
    max(r) FILTER (fold = 2) AS corr_2,
    max(r) FILTER (fold = 3) AS corr_3,
    count(*) FILTER (fold > 0 AND r > 0) = 3 OR count(*) FILTER (fold > 0 AND r < 0) = 3 AS stable
FROM (SELECT DISTINCT feature FROM observed) LEFT JOIN correlated USING (feature)
GROUP BY feature
