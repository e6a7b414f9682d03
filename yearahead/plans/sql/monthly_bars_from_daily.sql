SELECT
    stock,
    date_trunc('month', trade_date)::DATE AS date,
    arg_min(raw_open * factor, trade_date) FILTER (isfinite(raw_open) AND raw_open > 0) AS adj_open,
    max(raw_high * factor) FILTER (isfinite(raw_high) AND raw_high > 0) AS adj_high,
    min(raw_low * factor) FILTER (isfinite(raw_low) AND raw_low > 0) AS adj_low,
    arg_max(raw_close * factor, trade_date) AS adj_close,
    sum(volume)::BIGINT AS volume,
    count(*) AS n_days
FROM {{adjusted_quotes}}
GROUP BY 1, 2
