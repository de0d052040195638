-- The overview of stored and accepted ticks together, beside the count before the save.
WITH valid_ticks AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM tick_feed
    WHERE COLUMNS(lambda c: NOT regexp_matches(c, '_[2-5]$|^localtime$')) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
),
accepted AS (
    SELECT * FROM valid_ticks
    WHERE batch_id NOT IN (SELECT batch_id FROM tick_feed ANTI JOIN valid_ticks USING (seq))
),
keys AS (
    SELECT symbol, exchange, datetime, true AS was_stored FROM tick_data
    UNION ALL
    SELECT symbol, exchange, datetime, false FROM accepted
)
SELECT symbol, exchange, nullif(count(*) FILTER (was_stored), 0) AS count_at_stop,
       count(DISTINCT datetime) AS "count", min(datetime) AS start_dt, max(datetime) AS end_dt
FROM keys
GROUP BY symbol, exchange
