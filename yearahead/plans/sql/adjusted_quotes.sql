WITH kept AS (
    SELECT *
    FROM (
        SELECT *
        FROM daily_quotes
        QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY quote_id DESC) = 1
    )
    WHERE isfinite(raw_close) AND raw_close > 0
),
actions AS (
    SELECT
        a.stock,
        a.ex_date,
        a.kind,
        CASE
            WHEN a.kind = 'split' THEN 1 / a.amount
            WHEN a.kind = 'dividend' AND a.amount < kept.raw_close
                THEN 1 - a.amount / kept.raw_close
        END AS multiplier
    FROM (SELECT DISTINCT * FROM corporate_actions) AS a
    ASOF LEFT JOIN kept ON a.stock = kept.stock AND a.ex_date > kept.trade_date
    WHERE isfinite(a.amount) AND a.amount > 0
        AND a.ex_date <= (SELECT max(trade_date) FROM kept AS k WHERE k.stock = a.stock)
)
SELECT
    kept.*,
    coalesce(product(multiplier), 1) AS factor,
    coalesce(product(multiplier) FILTER (kind = 'split'), 1) AS split_factor
FROM kept LEFT JOIN actions ON actions.stock = kept.stock AND ex_date > trade_date
GROUP BY ALL
