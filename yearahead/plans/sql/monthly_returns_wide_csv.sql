WITH universe AS (
    SELECT unnest(['QVORAX', 'ZELUNT', 'KYMBRO', 'OSTVEL', 'DRAVUN.XA']) AS stock
)
SELECT
    date,
    max(ret) FILTER (stock = 'QVORAX') AS qvorax,
    max(ret) FILTER (stock = 'ZELUNT') AS zelunt,
    max(ret) FILTER (stock = 'KYMBRO') AS kymbro,
    max(ret) FILTER (stock = 'OSTVEL') AS ostvel,
    max(ret) FILTER (stock = 'DRAVUN.XA') AS dravun_xa
FROM {{monthly_returns}}
GROUP BY date
