-- The overview as it is, with its bounds also in UTC.
SELECT *,
       timezone('UTC', timezone('Asia/Shanghai', start_dt)) AS start_utc,
       timezone('UTC', timezone('Asia/Shanghai', end_dt)) AS end_utc
FROM tick_overview
