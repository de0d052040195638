-- A line counts if each of its known fields is sound and its key is complete; the last line of a key wins.
WITH members AS (
    SELECT line_id, payload, unnest(json_keys(if(json_valid(payload), payload, '{}'))) AS key
    FROM import_lines
    WHERE kind = 'bar'
      -- These words are not JSON, although json_valid lets them pass.
      AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '', 'g'), 'NaN|Infinity')
),
known AS (
    SELECT line_id, key, json_type(payload, '$.' || key) AS type, payload ->> ('$.' || key) AS text,
           '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-]\d\d:[0-5]\d|)$' AS notation
    FROM members
    WHERE key IN (SELECT column_name FROM (DESCRIBE bar_data))
),
judged AS (
    SELECT *, try_cast(regexp_extract(text, notation, 1) AS TIMESTAMP) AS clock,
           regexp_extract(text, notation, 2) AS zone,
           CASE
               WHEN key = 'symbol' THEN type = 'VARCHAR' AND text <> ''
               WHEN key = 'exchange' THEN type = 'VARCHAR' AND text IN (SELECT exchange FROM exchanges)
               WHEN key = 'datetime' THEN clock IS NOT NULL
               WHEN key = 'interval' THEN type = 'VARCHAR' AND text IN ('1m', '1h', 'd', 'w')
               ELSE regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
           END AS is_sound
    FROM known
),
records AS (
    SELECT line_id, map(list(key), list(text)) AS fields,
           max(if(zone = '', clock, timezone('Asia/Shanghai', try_cast(text AS TIMESTAMPTZ))))
               FILTER (key = 'datetime') AS datetime
    FROM judged
    GROUP BY line_id
    HAVING bool_and(is_sound IS TRUE)
       AND list_has_all(list(key), ['symbol', 'exchange', 'interval', 'datetime'])
)
SELECT fields['symbol'] AS symbol,
       fields['exchange'] AS exchange,
       datetime,
       fields['interval'] AS "interval",
       coalesce(fields['volume']::DOUBLE, 0) AS volume,
       coalesce(fields['turnover']::DOUBLE, 0) AS turnover,
       coalesce(fields['open_interest']::DOUBLE, 0) AS open_interest,
       coalesce(fields['open_price']::DOUBLE, 0) AS open_price,
       coalesce(fields['high_price']::DOUBLE, 0) AS high_price,
       coalesce(fields['low_price']::DOUBLE, 0) AS low_price,
       coalesce(fields['close_price']::DOUBLE, 0) AS close_price
FROM records
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, "interval", datetime ORDER BY line_id DESC) = 1
