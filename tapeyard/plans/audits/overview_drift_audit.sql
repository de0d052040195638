-- Listed beside true figures.
WITH listed AS (
    SELECT 'bar' AS kind, symbol, exchange, "interval", "count", start_dt, end_dt FROM bar_overview
    UNION ALL
    SELECT 'tick', symbol, exchange, 'tick', "count", start_dt, end_dt FROM tick_overview
),
stored AS (
    SELECT 'bar' AS kind, symbol, exchange, "interval", datetime FROM bar_data
    UNION ALL
    SELECT 'tick', symbol, exchange, 'tick', datetime FROM tick_data
),
actual AS (
    SELECT kind, symbol, exchange, "interval", count(*) AS n, min(datetime) AS true_start, max(datetime) AS true_end
    FROM stored
    GROUP BY ALL
)
SELECT kind, symbol, exchange, "interval",
       "count" AS listed_count, start_dt AS listed_start, end_dt AS listed_end,
       coalesce(n, 0) AS true_count, true_start, true_end,
       CASE WHEN "count" IS NULL THEN 'unlisted'
            WHEN n IS NULL THEN 'orphan'
            WHEN "count" <> n AND (start_dt <> true_start OR end_dt <> true_end) THEN 'wrong_both'
            WHEN "count" <> n THEN 'wrong_count'
            WHEN start_dt <> true_start OR end_dt <> true_end THEN 'wrong_bounds'
            ELSE 'ok' END AS status
FROM listed FULL JOIN actual USING (kind, symbol, exchange, "interval")
