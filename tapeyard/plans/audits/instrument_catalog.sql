-- Bars and ticks summed up per instrument; only bars have an interval, and only ticks a name.
SELECT symbol, exchange,
       arg_max(name, datetime) FILTER (name <> '') AS name,
       coalesce(string_agg(DISTINCT "interval", ',' ORDER BY "interval"), '') AS intervals,
       count("interval") AS bar_count, count(name) AS tick_count,
       min(datetime) AS first_dt, max(datetime) AS last_dt
FROM (FROM bar_data UNION ALL BY NAME FROM tick_data)
GROUP BY symbol, exchange
