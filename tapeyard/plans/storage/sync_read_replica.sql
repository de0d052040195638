-- Compares the stored records with what the last valid feed row of each key and then the deletes make of them.
WITH sent AS (
    SELECT 'bar' AS kind, * FROM bar_feed WHERE COLUMNS(*) IS NOT NULL AND "interval" IN ('1m', '1h', 'd', 'w')
    UNION ALL BY NAME
    SELECT 'tick' AS kind, 'tick' AS "interval", * FROM tick_feed
    WHERE COLUMNS(lambda c: NOT regexp_matches(c, '_[2-5]$|^localtime$')) IS NOT NULL
),
versions AS (
    SELECT 'bar' AS kind, * FROM bar_data
    UNION ALL BY NAME
    SELECT 'tick' AS kind, 'tick' AS "interval", * FROM tick_data
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_id, is_stream) REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM sent
    WHERE symbol <> '' AND exchange IN (SELECT exchange FROM exchanges)
),
before AS (
    SELECT * EXCLUDE (seq) FROM versions WHERE seq IS NULL
),
after AS (
    SELECT * EXCLUDE (seq)
    FROM versions AS v
    WHERE NOT EXISTS (
        SELECT 1 FROM delete_requests AS d
        WHERE d.kind = v.kind AND d.symbol = v.symbol AND d.exchange = v.exchange
          AND (v.kind = 'tick' OR d."interval" = v."interval")
    )
    QUALIFY row_number() OVER (PARTITION BY kind, symbol, exchange, "interval", datetime ORDER BY seq DESC NULLS LAST) = 1
),
differing AS (
    SELECT *, true AS is_new FROM (FROM after EXCEPT FROM before)
    UNION ALL
    SELECT *, false FROM (FROM before EXCEPT FROM after)
),
sizes AS (
    SELECT kind, symbol, exchange, "interval", count(*) AS size FROM after GROUP BY ALL
)
SELECT kind, symbol, exchange, "interval", datetime,
       CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert' ELSE 'delete' END AS change,
       coalesce(any_value(size), 0) AS series_rows
FROM differing LEFT JOIN sizes USING (kind, symbol, exchange, "interval")
GROUP BY kind, symbol, exchange, "interval", datetime
