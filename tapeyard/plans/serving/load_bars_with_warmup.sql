-- Every request with its bars counted forwards, and the 30 before its start counted backwards.
SELECT request_id,
       if(datetime >= start_dt,
          row_number() OVER (PARTITION BY request_id, datetime >= start_dt ORDER BY datetime),
          -row_number() OVER (PARTITION BY request_id, datetime >= start_dt ORDER BY datetime DESC)) AS position,
       bar_data.*
FROM bar_data JOIN load_requests USING (symbol, exchange, "interval")
WHERE kind = 'bar' AND start_dt <= end_dt AND datetime <= end_dt
QUALIFY position >= -30
