-- Each row sent compared with all that its series sent before.
WITH sent AS (
    SELECT symbol, exchange, seq, datetime, count(*) AS deliveries
    FROM tick_feed
    WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, epoch_us(max(datetime) OVER earlier) - epoch_us(datetime) AS lateness,
           row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq) > 1 AS is_repeat
    FROM sent
    WINDOW earlier AS (PARTITION BY symbol, exchange ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT symbol, exchange, count(*) AS sent, sum(deliveries - 1)::BIGINT AS redelivered,
       count(*) FILTER (is_repeat) AS repeated_keys, count(*) FILTER (lateness > 0) AS late_rows,
       coalesce(max(lateness) FILTER (lateness > 0), 0) AS max_lateness_us
FROM compared
GROUP BY symbol, exchange
