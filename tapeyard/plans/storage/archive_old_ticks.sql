-- Before the cutoff, only the last tick of each minute stays.
WITH judged AS (
    SELECT symbol, exchange, datetime,
           datetime >= (SELECT max(datetime)::DATE - 7 FROM tick_data) AS is_recent,
           datetime = max(datetime) OVER (PARTITION BY symbol, exchange, date_trunc('minute', datetime)) AS is_last
    FROM tick_data
)
SELECT symbol, exchange,
       count(*) FILTER (is_recent) AS recent_rows,
       count(*) FILTER (NOT is_recent AND is_last) AS thinned_rows,
       count(*) FILTER (NOT is_recent AND NOT is_last) AS archived_rows,
       min(datetime) FILTER (is_recent OR is_last) AS start_dt,
       max(datetime) FILTER (is_recent OR is_last) AS end_dt
FROM judged
GROUP BY symbol, exchange
