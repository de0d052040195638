-- The calls of each series folded one at a time.
WITH RECURSIVE sent AS (
    SELECT DISTINCT seq, batch_id, is_stream, symbol, exchange, timezone('Asia/Shanghai', datetime) AS datetime
    FROM tick_feed
    WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND datetime IS NOT NULL
),
batches AS (
    SELECT batch_id, arg_min(symbol, seq) AS symbol, arg_min(exchange, seq) AS exchange,
           arg_min(is_stream, seq) AS is_stream, count(*) AS n,
           arg_min(datetime, seq) AS first_dt, arg_max(datetime, seq) AS last_dt
    FROM sent
    GROUP BY batch_id
),
arrivals AS (
    SELECT symbol, exchange, datetime, batch_id FROM sent
    UNION ALL
    SELECT symbol, exchange, datetime, NULL FROM tick_data
),
calls AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY batch_id) AS step,
           (SELECT count(DISTINCT a.datetime) FROM arrivals AS a
            WHERE a.symbol = b.symbol AND a.exchange = b.exchange
              AND (a.batch_id IS NULL OR a.batch_id <= b.batch_id)) AS ticks_then
    FROM batches AS b
),
states AS (
    SELECT symbol, exchange, 0::BIGINT AS step, "count", start_dt, end_dt
    FROM tick_overview FULL JOIN (SELECT DISTINCT symbol, exchange FROM calls) USING (symbol, exchange)
    UNION ALL
    SELECT s.symbol, s.exchange, c.step,
           CASE WHEN s."count" IS NULL THEN n WHEN is_stream THEN s."count" + n ELSE ticks_then END,
           CASE WHEN s."count" IS NULL THEN first_dt WHEN is_stream THEN start_dt ELSE least(start_dt, first_dt) END,
           CASE WHEN s."count" IS NULL OR is_stream THEN last_dt ELSE greatest(end_dt, last_dt) END
    FROM states AS s
    JOIN calls AS c ON c.symbol = s.symbol AND c.exchange = s.exchange AND c.step = s.step + 1
)
SELECT * EXCLUDE (step)
FROM states
QUALIFY step = max(step) OVER (PARTITION BY symbol, exchange)
