-- Every expected minute enumerated; missing ones with the same number of present minutes before them form a gap.
WITH bars AS (SELECT symbol, exchange, datetime AS moment, true AS is_present FROM bar_data WHERE "interval" = '1m'),
histories AS (SELECT symbol, exchange, min(moment) AS earliest, max(moment) AS latest FROM bars GROUP BY ALL),
clock AS (
    SELECT *, unnest(range(date_trunc('minute', open_dt), close_dt, INTERVAL 1 MINUTE)) AS moment
    FROM trading_sessions
),
expected AS (
    SELECT symbol, exchange, moment, is_present,
           count(is_present) OVER (PARTITION BY symbol, exchange ORDER BY moment) AS present_before
    FROM histories
    JOIN clock USING (exchange)
    LEFT JOIN bars USING (symbol, exchange, moment)
    WHERE moment >= open_dt AND moment BETWEEN earliest AND latest
)
SELECT symbol, exchange, min(moment) AS gap_start, max(moment) AS gap_end, count(*) AS missing_minutes
FROM expected
WHERE is_present IS NULL
GROUP BY symbol, exchange, present_before
