-- True figures for every series with ticks; the rows of other series stay.
SELECT symbol, exchange, count(*) AS "count", min(datetime) AS start_dt, max(datetime) AS end_dt
FROM tick_data
GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM tick_overview ANTI JOIN tick_data USING (symbol, exchange)
