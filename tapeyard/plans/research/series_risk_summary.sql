-- The trough is the first bar with the deepest drawdown, and the peak the first bar at the high before it.
WITH days AS (
    SELECT symbol, exchange, datetime, close_price,
           ln(close_price / lag(close_price) OVER in_order) AS log_return,
           max(close_price) OVER in_order AS high, 1 - close_price / high AS drawdown
    FROM bar_data
    WHERE "interval" = 'd' AND close_price > 0 AND close_price < 1e15
    WINDOW in_order AS (PARTITION BY symbol, exchange ORDER BY datetime)
),
peaked AS (SELECT *, min(datetime) OVER (PARTITION BY symbol, exchange, high) AS high_dt FROM days)
SELECT symbol, exchange, count(*) AS bar_count,
       arg_max(close_price, datetime) / arg_min(close_price, datetime) AS growth,
       stddev_samp(log_return) AS volatility, max(drawdown) AS max_drawdown,
       first(high_dt ORDER BY drawdown DESC, datetime) FILTER (drawdown > 0) AS peak_dt,
       first(datetime ORDER BY drawdown DESC, datetime) FILTER (drawdown > 0) AS trough_dt
FROM peaked
GROUP BY symbol, exchange
