WITH dated AS (SELECT *, date_trunc('month', as_of)::DATE AS date FROM outside_forecasts)
SELECT model_name, stock, date, predicted
FROM dated
QUALIFY isfinite(predicted) AND 1 = row_number() OVER (
    PARTITION BY model_name, stock, date ORDER BY submitted_at DESC, forecast_id DESC
)
