-- Only the first request for a series finds its bars and its overview row.
WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, exchange, "interval" ORDER BY request_id) = 1 AS is_first
    FROM delete_requests
    WHERE kind = 'bar'
),
sizes AS (SELECT symbol, exchange, "interval", count(*) AS stored FROM bar_data GROUP BY ALL)
SELECT request_id,
       if(is_first, coalesce(stored, 0), 0) AS deleted_rows,
       is_first AND "count" IS NOT NULL AS overview_removed,
       (SELECT count(*) FROM bar_data ANTI JOIN requests USING (symbol, exchange, "interval")) AS rows_left,
       (SELECT count(*) FROM bar_overview ANTI JOIN requests USING (symbol, exchange, "interval")) AS overview_rows_left
FROM requests
LEFT JOIN sizes USING (symbol, exchange, "interval")
LEFT JOIN bar_overview USING (symbol, exchange, "interval")
