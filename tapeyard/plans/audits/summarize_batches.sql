-- A batch is well formed if it has one series and no row that fails to be later than the one before.
WITH feeds AS (
    SELECT 'bar' AS kind, symbol, exchange, "interval", seq, batch_id, datetime FROM bar_feed
    UNION
    SELECT 'tick', symbol, exchange, 'tick', seq, batch_id, datetime FROM tick_feed
),
sent AS (
    SELECT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime) FROM feeds WHERE COLUMNS(*) IS NOT NULL
),
steps AS (
    SELECT *, lag(datetime) OVER (PARTITION BY kind, batch_id ORDER BY seq) AS previous_dt,
           count(*) OVER (PARTITION BY kind, batch_id) AS batch_rows
    FROM sent
)
SELECT kind, batch_id, symbol, exchange, "interval",
       count(*) AS row_count, count(DISTINCT datetime) AS key_count,
       arg_min(datetime, seq) AS first_dt, arg_max(datetime, seq) AS last_dt,
       min(datetime) AS min_dt, max(datetime) AS max_dt,
       count(*) = max(batch_rows) AND bool_and(previous_dt IS NULL OR previous_dt < datetime) AS well_formed
FROM steps
GROUP BY kind, batch_id, symbol, exchange, "interval"
