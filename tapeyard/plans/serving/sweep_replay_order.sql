-- The different rows that a sweep's requests select, numbered in time order.
WITH requests AS (
    SELECT * REPLACE (if(kind = 'tick', 'tick', "interval") AS "interval")
    FROM load_requests
    WHERE (kind = 'tick' OR kind = 'bar' AND load_requests."interval" IS NOT NULL)
      AND symbol IS NOT NULL AND exchange IS NOT NULL AND start_dt <= end_dt
),
stored AS (
    SELECT 'bar' AS kind, symbol, exchange, "interval", datetime, close_price AS price, volume FROM bar_data
    UNION ALL
    SELECT 'tick', symbol, exchange, 'tick', datetime, last_price, volume FROM tick_data
),
selected AS (
    SELECT DISTINCT sweep_id, stored.*
    FROM stored JOIN requests USING (kind, symbol, exchange, "interval")
    WHERE datetime BETWEEN start_dt AND end_dt
)
SELECT sweep_id,
       row_number() OVER (PARTITION BY sweep_id ORDER BY datetime, kind, symbol, exchange, "interval") AS position,
       * EXCLUDE (sweep_id)
FROM selected
