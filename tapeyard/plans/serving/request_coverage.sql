-- Each valid request compared with every row of its series.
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
found AS (
    SELECT request_id, min(datetime) AS series_start, max(datetime) AS series_end,
           count(*) FILTER (datetime BETWEEN start_dt AND end_dt) AS n,
           min(datetime) FILTER (datetime BETWEEN start_dt AND end_dt) AS first_dt,
           max(datetime) FILTER (datetime BETWEEN start_dt AND end_dt) AS last_dt
    FROM requests LEFT JOIN stored USING (kind, symbol, exchange, "interval")
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN n IS NULL THEN 'invalid'
            WHEN series_start IS NULL THEN 'unknown_series'
            WHEN n = 0 THEN 'empty'
            WHEN series_start > start_dt OR series_end < end_dt THEN 'partial'
            ELSE 'covered' END AS status,
       coalesce(n, 0) AS row_count, first_dt, last_dt
FROM load_requests LEFT JOIN found USING (request_id)
