SELECT
    timezone('UTC', fetched_at)::DATE AS fetch_day,
    count(*) AS n_rows,
    count(DISTINCT bar_id) AS n_bars,
    count(DISTINCT bar_id) FILTER (fetched_at > ts + to_hours(45 * 24)) AS n_late,
    count(DISTINCT bar_id) FILTER ((isfinite(adj_close) AND adj_close > 0) IS NOT TRUE)
        AS n_bad_close,
    count(DISTINCT stock) AS n_stocks
FROM price_bars
GROUP BY fetch_day
