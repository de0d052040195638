-- Each key keeps its last accepted bulk row, or else its last valid live row, or else its stored row.
WITH valid_bars AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM bar_feed
    WHERE COLUMNS(*) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
      AND "interval" IN ('1m', '1h', 'd', 'w')
),
versions AS (
    SELECT *, 0 AS writer, 0 AS seq FROM bar_data
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_id, is_stream), CASE WHEN is_stream THEN 1 ELSE 2 END AS writer
    FROM valid_bars
    WHERE is_stream OR batch_id NOT IN (SELECT batch_id FROM bar_feed ANTI JOIN valid_bars USING (seq) WHERE NOT is_stream)
)
SELECT * EXCLUDE (writer, seq), 1 AS refused_attempts
FROM versions
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, "interval", datetime ORDER BY writer DESC, seq DESC) = 1
