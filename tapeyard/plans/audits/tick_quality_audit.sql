-- Absent prices become null first, so no comparison with them holds.
WITH present AS (
    SELECT symbol, exchange, datetime,
           if(COLUMNS('price|limit') > 0 AND COLUMNS('price|limit') < 1e15, COLUMNS('price|limit'), NULL),
           least(*COLUMNS('volume|turnover|open_interest')) AS least_quantity,
           greatest(*COLUMNS('volume|turnover|open_interest')) AS greatest_quantity
    FROM tick_data
),
judged AS (
    SELECT symbol, exchange, datetime,
           last_price IS NULL AS no_last_price,
           bid_price_1 IS NULL OR ask_price_1 IS NULL AS missing_side,
           bid_price_1 >= ask_price_1 AS crossed,
           bid_price_2 >= bid_price_1 OR bid_price_3 >= bid_price_2
               OR bid_price_4 >= bid_price_3 OR bid_price_5 >= bid_price_4
               OR ask_price_2 <= ask_price_1 OR ask_price_3 <= ask_price_2
               OR ask_price_4 <= ask_price_3 OR ask_price_5 <= ask_price_4 AS level_order,
           last_price > limit_up OR last_price < limit_down AS beyond_limit,
           least_quantity < 0 OR greatest_quantity >= 1e15 AS bad_quantity
    FROM present
)
SELECT symbol, exchange, datetime, rule
FROM judged UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (symbol, exchange, datetime))))
WHERE is_broken
