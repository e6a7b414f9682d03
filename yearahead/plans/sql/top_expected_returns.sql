WITH listed AS (
    SELECT
        model_name,
        date,
        row_number() OVER (PARTITION BY model_name, date ORDER BY predicted DESC, stock)::INT
            AS place,
        stock,
        predicted
    FROM {{current_forecasts}}
    QUALIFY place <= 20
)
SELECT
    *,
    NOT EXISTS (
        FROM listed AS earlier
        WHERE earlier.model_name = listed.model_name
            AND earlier.stock = listed.stock
            AND earlier.date + INTERVAL 1 MONTH = listed.date
    ) AS is_new
FROM listed
