-- The true figures stand in only for an overview without any row.
WITH healed AS (
    SELECT symbol, exchange, "interval", count(*) AS "count", min(datetime) AS start_dt, max(datetime) AS end_dt
    FROM bar_data
    GROUP BY ALL
),
listings AS (
    SELECT 'as_found' AS scenario, * FROM bar_overview
    UNION ALL
    SELECT 'as_found', * FROM healed WHERE NOT EXISTS (SELECT 1 FROM bar_overview)
    UNION ALL
    SELECT 'lost', * FROM healed
)
SELECT *,
       timezone('UTC', timezone('Asia/Shanghai', start_dt)) AS start_utc,
       timezone('UTC', timezone('Asia/Shanghai', end_dt)) AS end_utc
FROM listings
