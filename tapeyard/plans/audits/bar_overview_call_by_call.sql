-- The calls of each series folded one at a time.
WITH RECURSIVE sent AS (
    SELECT DISTINCT seq, batch_id, is_stream, struct_pack(symbol, exchange, "interval") AS series,
           timezone('Asia/Shanghai', datetime) AS datetime
    FROM bar_feed
    WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND "interval" IS NOT NULL AND datetime IS NOT NULL
),
batches AS (
    SELECT batch_id, arg_min(series, seq) AS series, arg_min(is_stream, seq) AS is_stream, count(*) AS n,
           arg_min(datetime, seq) AS first_dt, arg_max(datetime, seq) AS last_dt
    FROM sent
    GROUP BY batch_id
),
arrivals AS (
    SELECT series, datetime, batch_id FROM sent
    UNION ALL
    SELECT struct_pack(symbol, exchange, "interval"), datetime, NULL FROM bar_data
),
calls AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY batch_id) AS step,
           (SELECT count(DISTINCT a.datetime) FROM arrivals AS a
            WHERE a.series = b.series AND (a.batch_id IS NULL OR a.batch_id <= b.batch_id)) AS bars_then
    FROM batches AS b
),
listed AS (SELECT struct_pack(symbol, exchange, "interval") AS series, "count", start_dt, end_dt FROM bar_overview),
states AS (
    SELECT series, 0::BIGINT AS step, "count", start_dt, end_dt
    FROM listed FULL JOIN (SELECT DISTINCT series FROM calls) USING (series)
    UNION ALL
    SELECT s.series, c.step,
           CASE WHEN s."count" IS NULL THEN n WHEN is_stream THEN s."count" + n ELSE bars_then END,
           CASE WHEN s."count" IS NULL THEN first_dt WHEN is_stream THEN start_dt ELSE least(start_dt, first_dt) END,
           CASE WHEN s."count" IS NULL OR is_stream THEN last_dt ELSE greatest(end_dt, last_dt) END
    FROM states AS s JOIN calls AS c ON c.series = s.series AND c.step = s.step + 1
)
SELECT series.symbol, series.exchange, series."interval", "count", start_dt, end_dt
FROM states
QUALIFY step = max(step) OVER (PARTITION BY series)
