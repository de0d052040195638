-- Every request paired with the bars of its series and range.
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY datetime) AS position, stored.*,
       timezone('UTC', timezone('Asia/Shanghai', datetime)) AS utc_time, 'DB' AS gateway_name
FROM bar_data AS stored
JOIN load_requests USING (symbol, exchange, "interval")
WHERE kind = 'bar' AND datetime BETWEEN start_dt AND end_dt
