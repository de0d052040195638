-- An append adds its number of times, keeps the start and takes over the end.
WITH valid_bars AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM bar_feed
    WHERE COLUMNS(*) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
      AND "interval" IN ('1m', '1h', 'd', 'w')
),
valid_ticks AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM tick_feed
    WHERE COLUMNS(lambda c: NOT regexp_matches(c, '_[2-5]$|^localtime$')) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
),
sent AS (
    SELECT 'bar' AS kind, symbol, exchange, "interval", datetime FROM valid_bars WHERE is_stream
    UNION
    SELECT 'tick', symbol, exchange, 'tick', datetime FROM valid_ticks WHERE is_stream
),
saved AS (
    SELECT kind, symbol, exchange, "interval", count(*) AS n, min(datetime) AS earliest, max(datetime) AS latest
    FROM sent
    GROUP BY ALL
),
listed AS (
    SELECT 'bar' AS kind, symbol, exchange, "interval", "count", start_dt, end_dt FROM bar_overview
    UNION ALL
    SELECT 'tick', symbol, exchange, 'tick', "count", start_dt, end_dt FROM tick_overview
)
SELECT kind, symbol, exchange, "interval",
       coalesce("count", 0) + coalesce(n, 0) AS "count",
       coalesce(start_dt, earliest) AS start_dt,
       coalesce(latest, end_dt) AS end_dt,
       CASE WHEN listed."count" IS NULL THEN 'seeded' WHEN n IS NULL THEN 'untouched' ELSE 'appended' END AS action
FROM listed FULL JOIN saved USING (kind, symbol, exchange, "interval")
