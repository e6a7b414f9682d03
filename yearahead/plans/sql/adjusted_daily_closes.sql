SELECT stock, trade_date, raw_close, factor, raw_close * factor AS adj_close
FROM {{adjusted_quotes}}
