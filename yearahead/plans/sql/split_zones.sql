WITH configs AS (
    SELECT * FROM run_configs JOIN {{config_bounds}} USING (config_id) WHERE verdict = 'ok'
),
months AS (
    SELECT *, unnest((SELECT list(config_id) FROM configs)) AS config_id
    FROM (SELECT date, count(ret) AS n_returns FROM {{return_panel}} GROUP BY date)
),
labelled AS (SELECT horizon, date, count(*) AS n FROM {{multi_horizon_labels}} GROUP BY ALL)
SELECT
    config_id,
    date,
    CASE
        WHEN date < data_start THEN 'pre'
        WHEN date < train_start THEN 'warmup'
        WHEN date <= train_end THEN 'train'
        WHEN date < test_start THEN 'gap'
        WHEN date <= test_end THEN 'test'
        ELSE 'post'
    END AS zone,
    n_returns,
    coalesce(n, 0) AS n_labelled
FROM months JOIN configs USING (config_id) LEFT JOIN labelled USING (horizon, date)
