-- The last version of each minute bar, joined with the last versions of the ticks in its sixty seconds.
WITH bars AS (
    SELECT symbol, exchange, datetime AS opened, seq, low_price, high_price
    FROM bar_feed
    WHERE "interval" = '1m'
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq DESC) = 1
),
ticks AS (
    SELECT symbol, exchange, datetime AS moment, last_price
    FROM tick_feed
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq DESC) = 1
)
SELECT symbol, exchange, timezone('Asia/Shanghai', opened) AS datetime, seq AS bar_seq,
       count(*) AS tick_count, min(last_price) AS tick_low, max(last_price) AS tick_high,
       bool_and((low_price > 0 AND high_price < 1e15 AND last_price BETWEEN low_price AND high_price) IS TRUE) AS agrees
FROM bars JOIN ticks USING (symbol, exchange)
WHERE last_price > 0 AND last_price < 1e15 AND moment >= opened AND moment < opened + INTERVAL 60 SECOND
GROUP BY ALL
