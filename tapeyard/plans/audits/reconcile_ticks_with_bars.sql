-- Each minute's tick range beside the bar stamped at that minute.
WITH bars AS (
    SELECT symbol, exchange, datetime AS minute_start, low_price AS bar_low, high_price AS bar_high
    FROM bar_data
    WHERE "interval" = '1m'
),
histories AS (
    SELECT symbol, exchange, min(minute_start) AS earliest, max(minute_start) AS latest FROM bars GROUP BY ALL
),
minutes AS (
    SELECT symbol, exchange, date_trunc('minute', datetime) AS minute_start,
           count(*) AS tick_count, min(last_price) AS tick_low, max(last_price) AS tick_high
    FROM tick_data
    WHERE last_price > 0 AND last_price < 1e15
    GROUP BY ALL
)
SELECT minutes.*, bar_low, bar_high,
       CASE WHEN bar_low IS NULL THEN 'no_bar'
            WHEN NOT (bar_low > 0 AND bar_low < 1e15 AND bar_high > 0 AND bar_high < 1e15) THEN 'bad_bar'
            WHEN tick_low < bar_low OR tick_high > bar_high THEN 'outside'
            ELSE 'ok' END AS status
FROM minutes
JOIN histories USING (symbol, exchange)
LEFT JOIN bars USING (symbol, exchange, minute_start)
WHERE minute_start BETWEEN earliest AND latest
