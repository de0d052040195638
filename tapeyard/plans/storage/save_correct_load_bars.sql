-- One week of one series after the feed's accepted batches, with the size of the whole series.
WITH valid_bars AS (
    SELECT DISTINCT * REPLACE (timezone('Asia/Shanghai', datetime) AS datetime)
    FROM bar_feed
    WHERE COLUMNS(*) IS NOT NULL
      AND symbol <> ''
      AND exchange IN (SELECT exchange FROM exchanges)
      AND "interval" IN ('1m', '1h', 'd', 'w')
),
accepted AS (
    SELECT * FROM valid_bars
    WHERE batch_id NOT IN (SELECT batch_id FROM bar_feed ANTI JOIN valid_bars USING (seq))
),
versions AS (
    SELECT *, NULL::BIGINT AS seq FROM bar_data
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_id, is_stream) FROM accepted
),
series AS (
    SELECT * EXCLUDE (seq)
    FROM versions
    WHERE symbol = '000001' AND exchange = 'XB' AND "interval" = '1h'
    QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY seq DESC NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY datetime) AS position, *,
       'DB' AS gateway_name, (SELECT count(*) FROM series) AS series_count
FROM series
WHERE datetime BETWEEN '2024-11-06 10:00:00' AND '2024-11-13 10:00:00'
ORDER BY datetime
