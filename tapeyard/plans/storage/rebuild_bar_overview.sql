-- True figures for every series with bars; the rows of other series stay.
SELECT symbol, exchange, "interval", count(*) AS "count", min(datetime) AS start_dt, max(datetime) AS end_dt
FROM bar_data
GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM bar_overview ANTI JOIN bar_data USING (symbol, exchange, "interval")
