-- One series over a closed range.
SELECT row_number() OVER (ORDER BY datetime) AS position, *,
       timezone('UTC', timezone('Asia/Shanghai', datetime)) AS utc_time, 'DB' AS gateway_name
FROM bar_data
WHERE symbol = '000001' AND exchange = 'XB' AND "interval" = '1h'
  AND datetime BETWEEN '2024-10-28 10:00:00' AND '2024-11-04 10:00:00'
ORDER BY datetime
