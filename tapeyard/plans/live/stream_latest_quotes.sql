-- The latest tick of each instrument, in its last version.
SELECT symbol, exchange, timezone('Asia/Shanghai', datetime) AS datetime, seq,
       last_price, bid_price_1, ask_price_1, bid_volume_1, ask_volume_1, volume
FROM tick_feed
WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, exchange ORDER BY tick_feed.datetime DESC, seq DESC) = 1
