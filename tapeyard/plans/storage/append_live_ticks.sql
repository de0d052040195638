-- The listed count adds every live time to the stored ones, even those that were stored already.
WITH valid_ticks AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM tick_feed
    WHERE COLUMNS(lambda c: NOT regexp_matches(c, '_[2-5]$|^localtime$')) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
),
keys AS (
    SELECT symbol, exchange, datetime, false AS is_live FROM tick_data
    UNION
    SELECT symbol, exchange, datetime, true FROM valid_ticks WHERE is_stream
)
SELECT symbol, exchange, count(*) AS "count",
       coalesce(min(datetime) FILTER (NOT is_live), min(datetime)) AS start_dt,
       coalesce(max(datetime) FILTER (is_live), max(datetime)) AS end_dt,
       count(DISTINCT datetime) AS stored_rows
FROM keys
GROUP BY ALL
