-- The listed count adds every live time to the stored ones, even those that were stored already.
WITH valid_bars AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM bar_feed
    WHERE COLUMNS(*) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
      AND "interval" IN ('1m', '1h', 'd', 'w')
),
keys AS (
    SELECT symbol, exchange, "interval", datetime, false AS is_live FROM bar_data
    UNION
    SELECT symbol, exchange, "interval", datetime, true FROM valid_bars WHERE is_stream
)
SELECT symbol, exchange, "interval", count(*) AS "count",
       coalesce(min(datetime) FILTER (NOT is_live), min(datetime)) AS start_dt,
       coalesce(max(datetime) FILTER (is_live), max(datetime)) AS end_dt,
       count(DISTINCT datetime) AS stored_rows
FROM keys
GROUP BY ALL
