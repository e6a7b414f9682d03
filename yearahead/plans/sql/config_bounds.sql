WITH derived AS (
    SELECT
        *,
        (test_start - to_months(horizon))::DATE AS last_train_day,
        (forecast_date - INTERVAL 1 MONTH)::DATE AS last_test_day,
        CASE
            WHEN horizon IS NULL OR horizon < 1 THEN 'bad_horizon'
            WHEN train_start IS NULL OR test_start IS NULL OR forecast_date IS NULL
                THEN 'missing_date'
            WHEN coalesce(len(feature_windows), 0) = 0
                OR len([w FOR w IN feature_windows IF w IS NULL OR w < 1]) > 0 THEN 'bad_windows'
            WHEN len([k FOR k IN lags IF k IS NULL OR k < 1]) > 0 THEN 'bad_lags'
            WHEN len([
                a FOR a IN aggregations
                IF a IS NULL OR a NOT IN (
                    'mean', 'min', 'max', 'std', 'sum', 'var',
                    'median', 'sem', 'count', 'skew', 'kurt', 'rank'
                )
            ]) > 0 THEN 'bad_aggregation'
            WHEN last_train_day < train_start THEN 'empty_train'
            WHEN last_test_day < test_start THEN 'empty_test'
            ELSE 'ok'
        END AS verdict
    FROM run_configs
)
SELECT
    config_id,
    verdict,
    if(verdict = 'ok', train_start - to_months(list_max(feature_windows)), NULL)::DATE
        AS data_start,
    if(verdict = 'ok', last_train_day, NULL) AS train_end,
    if(verdict = 'ok', last_test_day, NULL) AS test_end,
    if(verdict = 'ok', 1 + list_sum([
        1 + coalesce(list_unique(aggregations), 0)
            + coalesce(list_unique([k FOR k IN lags IF k <= w]), 0)
        FOR w IN list_distinct(feature_windows)
    ]), NULL)::INT AS n_features
FROM derived
