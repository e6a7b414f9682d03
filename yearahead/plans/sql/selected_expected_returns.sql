WITH latest AS (SELECT stock, date FROM {{return_panel}} QUALIFY date = max(date) OVER ()),
winner AS (SELECT model FROM {{backtest_models}} WHERE chosen)
SELECT stock, date, model, prediction AS mu_forecast
FROM {{candidate_forecasts}} JOIN latest USING (stock, date) JOIN winner USING (model)
