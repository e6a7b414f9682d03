WITH entries AS (
    SELECT stock, count(*) AS n_entries FROM universe WHERE stock IS NOT NULL GROUP BY stock
),
bars AS (SELECT stock, count(*) AS n FROM {{price_scan}} GROUP BY stock),
history AS (
    SELECT
        stock,
        count(*) AS n,
        min(date) AS first_date,
        max(date) AS last_date,
        count(*) FILTER (date BETWEEN DATE '2015-02-01' AND DATE '2023-01-01') AS n_needed
    FROM {{monthly_returns}}
    WHERE ret IS NOT NULL
    GROUP BY stock
)
SELECT
    stock,
    n_entries,
    coalesce(bars.n, 0) AS n_bars,
    coalesce(history.n, 0) AS n_returns,
    first_date,
    last_date,
    coalesce(date_diff('month', first_date, last_date) + 1 - history.n, 0) AS n_holes,
    coalesce(n_needed = 96, false) AS trainable
FROM entries LEFT JOIN bars USING (stock) LEFT JOIN history USING (stock)
