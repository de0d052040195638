-- Minute volume by half hour of the exchange's own clock.
WITH slots AS (
    SELECT symbol, exchange,
           strftime(time_bucket(INTERVAL 30 MINUTE, timezone(time_zone, timezone('Asia/Shanghai', datetime))), '%H:%M')
               AS slot,
           count(*) AS bar_count, sum(volume) AS volume
    FROM bar_data JOIN exchanges USING (exchange)
    WHERE "interval" = '1m' AND volume >= 0 AND volume < 1e15
    GROUP BY ALL
)
SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY symbol, exchange), 0) AS volume_share FROM slots
