-- Only the last version of a tick counts, and only if that version has a price.
WITH ticks AS (
    SELECT symbol, exchange, timezone('Asia/Shanghai', datetime) AS moment, last_price, volume
    FROM tick_feed
    WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq DESC) = 1
)
SELECT symbol, exchange, date_trunc('minute', moment) AS datetime,
       first(last_price ORDER BY moment) AS open_price, max(last_price) AS high_price,
       min(last_price) AS low_price, last(last_price ORDER BY moment) AS close_price,
       last(volume ORDER BY moment) AS day_volume, count(*) AS tick_count
FROM ticks
WHERE last_price > 0 AND last_price < 1e15
GROUP BY ALL
