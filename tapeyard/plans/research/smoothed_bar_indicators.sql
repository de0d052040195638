-- The recurrences followed bar by bar.
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT symbol, exchange, "interval", datetime, close_price, row_number() OVER in_order AS n,
           lag(close_price) OVER in_order AS previous,
           greatest(high_price, low_price, previous) - least(high_price, low_price, previous) AS true_range,
           greatest(close_price - previous, 0) AS up, greatest(previous - close_price, 0) AS down
    FROM bar_data
    WHERE COLUMNS('(high|low|close)_price') > 0 AND COLUMNS('(high|low|close)_price') < 1e15
    WINDOW in_order AS (PARTITION BY symbol, exchange, "interval" ORDER BY datetime)
),
states AS (
    SELECT symbol, exchange, "interval", datetime, n, close_price AS ema_20, true_range AS atr_14,
           NULL::DOUBLE AS gain, NULL::DOUBLE AS loss, NULL::DOUBLE AS rsi_14
    FROM bars
    WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.exchange, b."interval", b.datetime, b.n,
           2 / 21 * close_price + 19 / 21 * ema_20,
           1 / 14 * true_range + 13 / 14 * atr_14,
           coalesce(1 / 14 * up + 13 / 14 * gain, up) AS new_gain,
           coalesce(1 / 14 * down + 13 / 14 * loss, down) AS new_loss,
           if(close_price = previous, rsi_14, 100 * new_gain / (new_gain + new_loss))
    FROM states AS s
    JOIN bars AS b ON b.symbol = s.symbol AND b.exchange = s.exchange AND b."interval" = s."interval" AND b.n = s.n + 1
)
SELECT * EXCLUDE (n, gain, loss) FROM states
