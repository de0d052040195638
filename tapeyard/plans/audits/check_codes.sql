-- Codes outside their lists, counted per table and column.
WITH coded AS (
    SELECT 'bar_feed' AS table_name, symbol, exchange, "interval" FROM bar_feed
    UNION ALL SELECT 'bar_data', symbol, exchange, "interval" FROM bar_data
    UNION ALL SELECT 'bar_overview', symbol, exchange, "interval" FROM bar_overview
    UNION ALL SELECT 'tick_feed', symbol, exchange, NULL FROM tick_feed
    UNION ALL SELECT 'tick_data', symbol, exchange, NULL FROM tick_data
    UNION ALL SELECT 'tick_overview', symbol, exchange, NULL FROM tick_overview
),
findings AS (
    SELECT table_name, 'exchange' AS column_name, exchange AS code, symbol
    FROM coded WHERE exchange NOT IN (SELECT exchange FROM exchanges)
    UNION ALL
    SELECT table_name, 'interval', "interval", symbol FROM coded WHERE "interval" NOT IN ('1m', '1h', 'd', 'w')
)
SELECT table_name, column_name, code, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM findings
WHERE code IS NOT NULL
GROUP BY ALL
