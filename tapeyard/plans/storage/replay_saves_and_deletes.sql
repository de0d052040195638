-- A row survives if no delete of its series follows it; the last survivor of a key wins.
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
FROM versions AS v
WHERE NOT EXISTS (
    SELECT 1 FROM delete_requests AS d
    WHERE d.kind = 'bar' AND d.symbol = v.symbol AND d.exchange = v.exchange AND d."interval" = v."interval"
      AND (v.seq IS NULL OR v.seq <= d.after_seq)
)
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, "interval", datetime ORDER BY seq DESC NULLS LAST) = 1
