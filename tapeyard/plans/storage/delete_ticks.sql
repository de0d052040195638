-- Only the first request for a series finds its ticks and its overview row.
WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY request_id) = 1 AS is_first
    FROM delete_requests
    WHERE kind = 'tick'
),
sizes AS (SELECT symbol, exchange, count(*) AS stored FROM tick_data GROUP BY ALL)
SELECT request_id,
       if(is_first, coalesce(stored, 0), 0) AS deleted_rows,
       is_first AND "count" IS NOT NULL AS overview_removed,
       (SELECT count(*) FROM tick_data ANTI JOIN requests USING (symbol, exchange)) AS rows_left,
       (SELECT count(*) FROM tick_overview ANTI JOIN requests USING (symbol, exchange)) AS overview_rows_left,
       (SELECT count(*) FROM bar_data) AS bars_left
FROM requests
LEFT JOIN sizes USING (symbol, exchange)
LEFT JOIN tick_overview USING (symbol, exchange)
