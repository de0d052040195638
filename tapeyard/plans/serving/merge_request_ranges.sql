-- A request opens a new range unless an earlier one reaches its start.
WITH requests AS (
    SELECT * REPLACE (if(kind = 'tick', 'tick', "interval") AS "interval")
    FROM load_requests
    WHERE (kind = 'tick' OR kind = 'bar' AND load_requests."interval" IS NOT NULL)
      AND symbol IS NOT NULL AND exchange IS NOT NULL AND start_dt <= end_dt
),
stored AS (
    SELECT 'bar' AS kind, symbol, exchange, "interval", datetime FROM bar_data
    UNION ALL
    SELECT 'tick', symbol, exchange, 'tick', datetime FROM tick_data
),
flagged AS (
    SELECT *, (start_dt <= max(end_dt) OVER earlier) IS NOT TRUE AS opens
    FROM requests
    WINDOW earlier AS (
        PARTITION BY kind, symbol, exchange, "interval" ORDER BY start_dt, request_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY kind, symbol, exchange, "interval" ORDER BY start_dt) AS number
    FROM flagged
),
merged AS (
    SELECT kind, symbol, exchange, "interval", min(start_dt) AS start_dt, max(end_dt) AS end_dt,
           count(*) AS request_count, count(DISTINCT sweep_id) AS sweep_count
    FROM numbered
    GROUP BY kind, symbol, exchange, "interval", number
)
SELECT merged.*, count(*) FILTER (datetime BETWEEN start_dt AND end_dt) AS row_count
FROM merged LEFT JOIN stored USING (kind, symbol, exchange, "interval")
GROUP BY ALL
