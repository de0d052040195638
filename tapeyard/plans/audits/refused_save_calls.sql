-- A row's reason is its first missing value in table order, or else its first unknown code.
WITH sent AS (
    SELECT 'bar' AS kind, batch_id, seq, symbol, exchange, "interval", to_json(bar_feed) AS cells FROM bar_feed
    UNION ALL
    SELECT 'tick', batch_id, seq, symbol, exchange, NULL, to_json(tick_feed) FROM tick_feed
),
judged AS (
    SELECT kind, batch_id, seq,
           [
               name FOR name IN json_keys(cells)
               IF contains(cells, '"' || name || '":null') AND NOT regexp_matches(name, '_[2-5]$|^localtime$')
           ] AS missing,
           CASE WHEN len(missing) > 0 THEN 'null ' || missing[1]
                WHEN symbol = '' THEN 'empty symbol'
                WHEN exchange NOT IN (SELECT exchange FROM exchanges) THEN 'unknown exchange'
                WHEN "interval" NOT IN ('1m', '1h', 'd', 'w') THEN 'unknown interval' END AS problem
    FROM sent
)
SELECT kind, batch_id, min(seq) AS invalid_seq, arg_min(problem, seq) AS reason
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
