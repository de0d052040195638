-- A bar is stored if its whole batch is valid, and a tick if it is valid itself: first without XE, then with it.
WITH judged AS (
    SELECT 'bar' AS kind, batch_id AS unit, seq, symbol, exchange, "interval", datetime,
           "interval" IN ('1m', '1h', 'd', 'w') AND seq IN (SELECT seq FROM bar_feed WHERE COLUMNS(*) IS NOT NULL) AS is_whole
    FROM bar_feed
    UNION ALL
    SELECT 'tick', seq, seq, symbol, exchange, 'tick', datetime,
           seq IN (SELECT seq FROM tick_feed WHERE COLUMNS(lambda c: NOT regexp_matches(c, '_[2-5]$|^localtime$')) IS NOT NULL)
    FROM tick_feed
),
checked AS (
    SELECT *, coalesce(is_whole AND symbol <> '' AND (exchange = 'XE' OR exchange IN (SELECT exchange FROM exchanges)), false) AS is_valid
    FROM judged
),
outcomes AS (
    SELECT *, bool_and(is_valid AND exchange <> 'XE') OVER together AS at_first, bool_and(is_valid) OVER together AS at_last
    FROM checked
    WINDOW together AS (PARTITION BY kind, unit)
)
SELECT kind, exchange,
       count(DISTINCT (symbol, "interval", datetime)) FILTER (at_first) AS stored_before,
       count(DISTINCT seq) FILTER (NOT at_first) AS refused_before,
       count(DISTINCT (symbol, "interval", datetime)) FILTER (at_last) AS stored_after,
       count(DISTINCT seq) FILTER (NOT at_last) AS refused_after
FROM outcomes
WHERE exchange IS NOT NULL
GROUP BY kind, exchange
