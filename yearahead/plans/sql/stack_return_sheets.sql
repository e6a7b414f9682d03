SELECT
    sheet_id,
    line_no,
    generate_subscripts(stocks, 1)::INT AS slot,
    unnest(stocks) AS stock,
    date_trunc('month', line_date)::DATE AS date,
    unnest(rets) AS ret
FROM {{sheet_lines}}
WHERE verdict = 'good'
