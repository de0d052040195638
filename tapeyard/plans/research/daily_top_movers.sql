-- The ten most extreme ratios on each side of 1.
WITH moves AS (
    SELECT exchange, datetime::DATE AS trading_day, symbol, close_price,
           close_price / lag(close_price) OVER (PARTITION BY symbol, exchange ORDER BY datetime) AS close_ratio
    FROM bar_data
    WHERE "interval" = 'd' AND datetime = datetime::DATE AND close_price > 0 AND close_price < 1e15
)
SELECT exchange, trading_day, if(close_ratio > 1, 'up', 'down') AS side,
       if(close_ratio > 1,
          row_number() OVER (PARTITION BY exchange, trading_day ORDER BY close_ratio DESC, symbol),
          row_number() OVER (PARTITION BY exchange, trading_day ORDER BY close_ratio, symbol))::INTEGER AS place,
       symbol, close_price, close_ratio
FROM moves
WHERE close_ratio <> 1
QUALIFY place <= 10
