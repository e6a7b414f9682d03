WITH labelled AS (
    SELECT * FROM {{return_features}} LEFT JOIN {{forward_returns}} USING (stock, date)
)
SELECT 'train' AS split, * FROM labelled WHERE date BETWEEN DATE '2015-01-01' AND DATE '2022-01-01'
UNION ALL
SELECT 'test', * FROM labelled WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-01'
UNION ALL
SELECT 'forecast', * FROM labelled WHERE target IS NULL
QUALIFY date = max(date) OVER (PARTITION BY stock)
