-- Every valid row counts once; the bounds follow the order of sending.
WITH valid_ticks AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM tick_feed
    WHERE COLUMNS(lambda c: NOT regexp_matches(c, '_[2-5]$|^localtime$')) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
),
sent AS (
    SELECT symbol, exchange, count(*) AS n, arg_min(datetime, seq) AS first_dt, arg_max(datetime, seq) AS last_dt
    FROM valid_ticks
    GROUP BY ALL
)
SELECT symbol, exchange, coalesce("count", 0) + coalesce(n, 0) AS "count",
       coalesce(start_dt, first_dt) AS start_dt, coalesce(last_dt, end_dt) AS end_dt
FROM tick_overview FULL JOIN sent USING (symbol, exchange)
