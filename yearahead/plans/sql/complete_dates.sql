WITH labels AS {{forward_returns}}
SELECT
    date,
    count(*) AS n_stocks,
    count(target) AS n_labelled,
    bool_and(target IS NOT NULL) AS complete
FROM {{return_panel}} LEFT JOIN labels USING (stock, date)
GROUP BY date
