WITH averages AS {{trailing_averages}}
SELECT 'test' AS split, * FROM averages WHERE year(date) = 2023
UNION ALL
SELECT 'forecast', * FROM averages WHERE date = (SELECT max(date) FROM averages)
