-- Each key keeps its valid row with the highest seq, or else its stored row.
WITH valid_bars AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM bar_feed
    WHERE COLUMNS(*) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
      AND "interval" IN ('1m', '1h', 'd', 'w')
),
versions AS (
    SELECT *, NULL::BIGINT AS seq FROM bar_data
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_id, is_stream) FROM valid_bars
)
SELECT * EXCLUDE (seq)
FROM versions
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, "interval", datetime ORDER BY seq DESC NULLS LAST) = 1
