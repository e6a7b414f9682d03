WITH observed AS (SELECT * FROM {{feature_values}} WHERE split = 'train'),
paired AS (
    SELECT
        a.feature AS feature_a,
        b.feature AS feature_b,
        if(b.value IS NULL, NULL, a.value) AS x,
        if(a.value IS NULL, NULL, b.value) AS y
    FROM observed AS a JOIN observed AS b USING (stock, date)
    WHERE a.feature < b.feature
)
SELECT
    feature_a,
    feature_b,
    count(x) AS n_rows,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired
GROUP BY feature_a, feature_b
