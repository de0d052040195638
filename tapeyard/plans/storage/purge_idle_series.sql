-- A series is idle if it ended over 30 days before the newest bar and no request names it.
WITH series AS (
    SELECT symbol, exchange, "interval", max(datetime) AS end_dt, count(*) AS rows_before FROM bar_data GROUP BY ALL
),
demand AS (SELECT symbol, exchange, "interval", count(*) AS n FROM load_requests WHERE kind = 'bar' GROUP BY ALL)
SELECT symbol, exchange, "interval", end_dt, coalesce(n, 0) AS request_count, rows_before,
       n IS NULL AND end_dt + INTERVAL 720 HOUR < max(end_dt) OVER () AS purged,
       if(purged, 0, rows_before) AS rows_after
FROM series LEFT JOIN demand USING (symbol, exchange, "interval")
