SELECT model_name, stock, date, predicted, avg_12 AS benchmark, (predicted + avg_12) / 2 AS ensemble
FROM {{current_forecasts}} LEFT JOIN {{trailing_averages}} USING (stock, date)
