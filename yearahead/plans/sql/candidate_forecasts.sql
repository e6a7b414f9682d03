WITH outside AS {{ensemble_forecast}}
SELECT model, stock, date, prediction
FROM {{trailing_averages}}
UNPIVOT (
    prediction FOR model IN (
        avg_12 AS '12m_avg', avg_24 AS '24m_avg', avg_36 AS '36m_avg', avg_60 AS '60m_avg'
    )
)
UNION ALL
SELECT 'outside:' || model_name, stock, date, predicted FROM outside
UNION ALL
SELECT 'ensemble:' || model_name, stock, date, ensemble FROM outside WHERE ensemble IS NOT NULL
