SELECT
    split,
    stock,
    date,
    dense_rank() OVER (ORDER BY stock) - 1 AS stock_code,
    [
        target_today,
        trend_3, mean_3, min_3, max_3, std_3, autocorr_3_lag_1, autocorr_3_lag_3,
        trend_6, mean_6, min_6, max_6, std_6, autocorr_6_lag_1, autocorr_6_lag_3,
        trend_12, mean_12, min_12, max_12, std_12, autocorr_12_lag_1, autocorr_12_lag_3
    ] AS features,
    (22 - list_count(features))::INT AS n_missing,
    target
FROM {{train_test_forecast_sets}}
