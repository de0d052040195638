-- Each winning row compared with the stored tick of its key.
WITH valid_ticks AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM tick_feed
    WHERE COLUMNS(lambda c: NOT regexp_matches(c, '_[2-5]$|^localtime$')) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
),
accepted AS (
    SELECT * FROM valid_ticks
    WHERE batch_id NOT IN (SELECT batch_id FROM tick_feed ANTI JOIN valid_ticks USING (seq))
),
sent AS (
    SELECT * EXCLUDE (seq, batch_id, is_stream), count(*) OVER same_key AS copies
    FROM accepted
    WINDOW same_key AS (PARTITION BY symbol, exchange, datetime)
    QUALIFY seq = max(seq) OVER same_key
),
sides AS (
    SELECT symbol, exchange, datetime, copies, name, "localtime",
           list_value(*COLUMNS(* EXCLUDE (symbol, exchange, datetime, copies, name, "localtime"))) AS measures
    FROM (FROM sent UNION ALL BY NAME FROM tick_data)
),
pairs AS (
    SELECT symbol, exchange, incoming.copies, stored.name IS NULL AS is_new,
           incoming.name = stored.name AND incoming."localtime" IS NOT DISTINCT FROM stored."localtime"
               AND incoming.measures IS NOT DISTINCT FROM stored.measures AS is_same,
           incoming."localtime" IS NULL AND stored."localtime" IS NOT NULL
               OR len([i FOR i IN range(1, 32) IF incoming.measures[i] IS NULL AND stored.measures[i] IS NOT NULL]) > 0
               AS erases
    FROM (FROM sides WHERE copies IS NOT NULL) AS incoming
    LEFT JOIN (FROM sides WHERE copies IS NULL) AS stored USING (symbol, exchange, datetime)
)
SELECT symbol, exchange, sum(copies)::BIGINT AS sent, sum(copies - 1)::BIGINT AS superseded,
       count(*) FILTER (is_new) AS inserted, count(*) FILTER (is_same) AS unchanged,
       count(*) FILTER (NOT is_new AND NOT is_same) AS changed, count(*) FILTER (erases) AS erasing
FROM pairs
GROUP BY symbol, exchange
