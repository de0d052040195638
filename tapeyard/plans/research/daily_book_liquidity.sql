-- Quoted ticks weighted by the time until the next tick of any kind.
WITH books AS (
    SELECT symbol, exchange, datetime::DATE AS tick_date, bid_price_1 AS bid, ask_price_1 AS ask,
           least(coalesce((epoch_us(lead(datetime) OVER in_order) - epoch_us(datetime)) / 1e6, 60), 60) AS weight,
           list_value(*COLUMNS('(bid|ask)_price')) AS prices, list_value(*COLUMNS('(bid|ask)_volume')) AS sizes
    FROM tick_data
    WINDOW in_order AS (PARTITION BY symbol, exchange ORDER BY datetime)
),
levels AS (
    SELECT *, [
               if(least(prices[i], sizes[i]) > 0 AND greatest(prices[i], sizes[i]) < 1e15 AND prices[i] IS NOT NULL,
                  coalesce(sizes[i], 0), 0)
               FOR i IN range(1, 11)
           ] AS resting
    FROM books
)
SELECT symbol, exchange, tick_date, count(*) AS quote_count, sum(weight) AS quoted_seconds,
       sum(weight * (ask - bid) / ((ask + bid) / 2)) / sum(weight) AS relative_spread,
       sum(weight * list_sum(resting[1:5])) / sum(weight) AS bid_depth,
       sum(weight * list_sum(resting[6:10])) / sum(weight) AS ask_depth
FROM levels
WHERE 0 < bid AND bid < ask AND ask < 1e15
GROUP BY ALL
