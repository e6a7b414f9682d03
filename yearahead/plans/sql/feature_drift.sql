WITH observed AS {{feature_values}},
means AS (
    SELECT
        feature,
        count(value) FILTER (split = 'train') AS n_train,
        count(value) FILTER (split = 'test') AS n_test,
        avg(value) FILTER (split = 'train') AS train_mean,
        avg(value) FILTER (split = 'test') AS test_mean,
        (test_mean - train_mean) / nullif(stddev_samp(value) FILTER (split = 'train'), 0)
            AS mean_shift
    FROM observed
    GROUP BY feature
),
cumulated AS (
    SELECT
        feature,
        sum((split = 'train')::INT) OVER up_to AS train,
        sum((split = 'test')::INT) OVER up_to AS test
    FROM observed
    WHERE value IS NOT NULL
    WINDOW up_to AS (PARTITION BY feature ORDER BY round(value, 9))
)
SELECT means.*, max(abs(train / nullif(n_train, 0) - test / nullif(n_test, 0))) AS ks
FROM means LEFT JOIN cumulated USING (feature)
GROUP BY ALL
