-- A version is a stored or sent row that differs from the one before it.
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
),
changes AS (
    SELECT *,
           concat_ws(
               ',',
               if(volume <> lag(volume) OVER sent, 'volume', NULL),
               if(turnover <> lag(turnover) OVER sent, 'turnover', NULL),
               if(open_interest <> lag(open_interest) OVER sent, 'open_interest', NULL),
               if(open_price <> lag(open_price) OVER sent, 'open_price', NULL),
               if(high_price <> lag(high_price) OVER sent, 'high_price', NULL),
               if(low_price <> lag(low_price) OVER sent, 'low_price', NULL),
               if(close_price <> lag(close_price) OVER sent, 'close_price', NULL)
           ) AS changed_columns
    FROM versions
    WINDOW sent AS (PARTITION BY symbol, exchange, "interval", datetime ORDER BY seq NULLS FIRST)
    QUALIFY row_number() OVER sent = 1 OR changed_columns <> ''
)
SELECT * EXCLUDE (seq, changed_columns),
       (row_number() OVER sent)::INTEGER AS version, seq AS from_seq, lead(seq) OVER sent AS to_seq, changed_columns
FROM changes
WINDOW sent AS (PARTITION BY symbol, exchange, "interval", datetime ORDER BY seq NULLS FIRST)
QUALIFY count(*) OVER (PARTITION BY symbol, exchange, "interval", datetime) > 1
