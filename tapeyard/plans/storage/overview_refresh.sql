-- A bulk save recounts the listed series and widens their bounds; unlisted ones start from the save alone.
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
    SELECT 'bar' AS kind, symbol, exchange, "interval", datetime FROM valid_bars
    UNION
    SELECT 'tick', symbol, exchange, 'tick', datetime FROM valid_ticks
),
saved AS (
    SELECT kind, symbol, exchange, "interval", count(*) AS n, min(datetime) AS earliest, max(datetime) AS latest
    FROM sent
    GROUP BY ALL
),
stored AS (
    SELECT 'bar' AS kind, symbol, exchange, "interval", datetime FROM bar_data
    UNION ALL
    SELECT 'tick', symbol, exchange, 'tick', datetime FROM tick_data
),
recounts AS (
    SELECT kind, symbol, exchange, "interval", count(*) AS total FROM (FROM stored UNION FROM sent) GROUP BY ALL
),
listed AS (
    SELECT 'bar' AS kind, symbol, exchange, "interval", "count", start_dt, end_dt FROM bar_overview
    UNION ALL
    SELECT 'tick', symbol, exchange, 'tick', "count", start_dt, end_dt FROM tick_overview
)
SELECT kind, symbol, exchange, "interval",
       CASE WHEN listed."count" IS NULL THEN n WHEN n IS NULL THEN listed."count" ELSE total END AS "count",
       least(start_dt, earliest) AS start_dt,
       greatest(end_dt, latest) AS end_dt,
       CASE WHEN listed."count" IS NULL THEN 'seeded' WHEN n IS NULL THEN 'untouched' ELSE 'refreshed' END AS action
FROM listed
FULL JOIN saved USING (kind, symbol, exchange, "interval")
LEFT JOIN recounts USING (kind, symbol, exchange, "interval")
