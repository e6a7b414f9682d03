SELECT split, stock, date, target, feature, value
FROM {{train_test_forecast_sets}}
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, stock, date, target))))
