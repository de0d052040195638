-- Of the bars that share a key on the New York clock, the later one wins.
WITH moved AS (
    SELECT * REPLACE (timezone('America/New_York', timezone('Asia/Shanghai', datetime)) AS datetime),
           bar_data.datetime AS source_dt
    FROM bar_data
)
SELECT *, count(*) OVER same_key AS merged_rows
FROM moved
WINDOW same_key AS (PARTITION BY symbol, exchange, "interval", datetime)
QUALIFY source_dt = max(source_dt) OVER same_key
