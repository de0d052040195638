-- Each key keeps its valid row with the highest seq, or else its stored row.
WITH valid_ticks AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM tick_feed
    WHERE COLUMNS(lambda c: NOT regexp_matches(c, '_[2-5]$|^localtime$')) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
),
versions AS (
    SELECT *, NULL::BIGINT AS seq FROM tick_data
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_id, is_stream) FROM valid_ticks
)
SELECT * EXCLUDE (seq)
FROM versions
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY seq DESC NULLS LAST) = 1
