-- The same rows counted at three levels.
WITH stored AS (
    SELECT 'bar' AS kind, symbol, exchange, "interval", datetime FROM bar_data
    UNION ALL
    SELECT 'tick', symbol, exchange, 'tick', datetime FROM tick_data
),
series AS (SELECT kind, symbol, exchange, "interval", count(*) AS row_count FROM stored GROUP BY ALL)
SELECT 'series' AS level, *, 1::BIGINT AS series_count FROM series
UNION ALL
SELECT 'exchange', kind, '*', exchange, '*', sum(row_count)::BIGINT, count(*) FROM series GROUP BY kind, exchange
UNION ALL
SELECT 'table', kind, '*', '*', '*', coalesce(sum(row_count), 0)::BIGINT, count(row_count)
FROM (VALUES ('bar'), ('tick')) AS kinds(kind) LEFT JOIN series USING (kind)
GROUP BY kind
