-- A pause of more than five minutes starts a new span.
WITH times AS (
    SELECT DISTINCT symbol, exchange, timezone('Asia/Shanghai', datetime) AS moment
    FROM tick_feed
    WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND datetime IS NOT NULL
),
pauses AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY symbol, exchange ORDER BY moment) + INTERVAL 5 MINUTE AS paused
    FROM times
),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY symbol, exchange ORDER BY moment) AS span FROM pauses
)
SELECT symbol, exchange, min(moment) AS span_start, max(moment) AS span_end, count(*) AS tick_count
FROM numbered
GROUP BY symbol, exchange, span
