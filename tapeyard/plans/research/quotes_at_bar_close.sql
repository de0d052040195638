-- The latest tick within the five minutes before each bar's end.
WITH bars AS (
    SELECT *, datetime + if("interval" = '1m', INTERVAL 1 MINUTE, INTERVAL 1 HOUR) AS bar_end
    FROM bar_data
    WHERE "interval" IN ('1m', '1h')
)
SELECT b.symbol, b.exchange, "interval", b.datetime, close_price,
       t.datetime AS tick_dt, last_price, bid_price_1, ask_price_1, bid_volume_1, ask_volume_1
FROM bars AS b
LEFT JOIN tick_data AS t
       ON t.symbol = b.symbol AND t.exchange = b.exchange
      AND t.datetime < bar_end AND t.datetime >= bar_end - INTERVAL 5 MINUTE
QUALIFY row_number() OVER (PARTITION BY b.symbol, b.exchange, "interval", b.datetime ORDER BY t.datetime DESC) = 1
