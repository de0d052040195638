-- A line counts if each of its known fields is sound and its key is complete; the last line of a key wins.
WITH members AS (
    SELECT line_id, payload, unnest(json_keys(if(json_valid(payload), payload, '{}'))) AS key
    FROM import_lines
    WHERE kind = 'tick'
      -- These words are not JSON, although json_valid lets them pass.
      AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '', 'g'), 'NaN|Infinity')
),
known AS (
    SELECT line_id, key, json_type(payload, '$.' || key) AS type, payload ->> ('$.' || key) AS text,
           '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-]\d\d:[0-5]\d|)$' AS notation
    FROM members
    WHERE key IN (SELECT column_name FROM (DESCRIBE tick_data))
),
judged AS (
    SELECT *, try_cast(regexp_extract(text, notation, 1) AS TIMESTAMP) AS clock,
           regexp_extract(text, notation, 2) AS zone,
           CASE
               WHEN key = 'symbol' THEN type = 'VARCHAR' AND text <> ''
               WHEN key = 'exchange' THEN type = 'VARCHAR' AND text IN (SELECT exchange FROM exchanges)
               WHEN key = 'datetime' THEN clock IS NOT NULL
               WHEN key = 'name' THEN type = 'VARCHAR'
               WHEN type = 'NULL' THEN regexp_matches(key, '_[2-5]$|^localtime$')
               WHEN key = 'localtime' THEN clock IS NOT NULL AND zone = ''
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
       AND list_has_all(list(key), ['symbol', 'exchange', 'datetime'])
)
SELECT fields['symbol'] AS symbol,
       fields['exchange'] AS exchange,
       datetime,
       coalesce(fields['name'], '') AS name,
       coalesce(fields['volume']::DOUBLE, 0) AS volume,
       coalesce(fields['turnover']::DOUBLE, 0) AS turnover,
       coalesce(fields['open_interest']::DOUBLE, 0) AS open_interest,
       coalesce(fields['last_price']::DOUBLE, 0) AS last_price,
       coalesce(fields['last_volume']::DOUBLE, 0) AS last_volume,
       coalesce(fields['limit_up']::DOUBLE, 0) AS limit_up,
       coalesce(fields['limit_down']::DOUBLE, 0) AS limit_down,
       coalesce(fields['open_price']::DOUBLE, 0) AS open_price,
       coalesce(fields['high_price']::DOUBLE, 0) AS high_price,
       coalesce(fields['low_price']::DOUBLE, 0) AS low_price,
       coalesce(fields['pre_close']::DOUBLE, 0) AS pre_close,
       coalesce(fields['bid_price_1']::DOUBLE, 0) AS bid_price_1,
       fields['bid_price_2']::DOUBLE AS bid_price_2,
       fields['bid_price_3']::DOUBLE AS bid_price_3,
       fields['bid_price_4']::DOUBLE AS bid_price_4,
       fields['bid_price_5']::DOUBLE AS bid_price_5,
       coalesce(fields['ask_price_1']::DOUBLE, 0) AS ask_price_1,
       fields['ask_price_2']::DOUBLE AS ask_price_2,
       fields['ask_price_3']::DOUBLE AS ask_price_3,
       fields['ask_price_4']::DOUBLE AS ask_price_4,
       fields['ask_price_5']::DOUBLE AS ask_price_5,
       coalesce(fields['bid_volume_1']::DOUBLE, 0) AS bid_volume_1,
       fields['bid_volume_2']::DOUBLE AS bid_volume_2,
       fields['bid_volume_3']::DOUBLE AS bid_volume_3,
       fields['bid_volume_4']::DOUBLE AS bid_volume_4,
       fields['bid_volume_5']::DOUBLE AS bid_volume_5,
       coalesce(fields['ask_volume_1']::DOUBLE, 0) AS ask_volume_1,
       fields['ask_volume_2']::DOUBLE AS ask_volume_2,
       fields['ask_volume_3']::DOUBLE AS ask_volume_3,
       fields['ask_volume_4']::DOUBLE AS ask_volume_4,
       fields['ask_volume_5']::DOUBLE AS ask_volume_5,
       fields['localtime']::TIMESTAMP AS "localtime"
FROM records
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY line_id DESC) = 1
