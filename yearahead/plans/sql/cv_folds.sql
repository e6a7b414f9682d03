SELECT
    gap,
    fold,
    role,
    min(date) AS first_date,
    max(date) AS last_date,
    count(target) AS n_labelled,
    avg(target) AS mean_target
FROM {{fold_months}} LEFT JOIN {{forward_returns}} USING (date)
GROUP BY gap, fold, role
