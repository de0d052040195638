-- Each day's leader, scaled by the ratios of all later rolls.
WITH futures AS (
    SELECT exchange, symbol[:-5] AS product, datetime::DATE AS trading_day, symbol, close_price, open_interest
    FROM bar_data
    WHERE "interval" = 'd' AND datetime = datetime::DATE AND regexp_full_match(symbol, '[A-Za-z]+[0-9]{4}')
      AND close_price > 0 AND close_price < 1e15 AND open_interest >= 0 AND open_interest < 1e15
),
leaders AS (
    SELECT * FROM futures
    QUALIFY row_number() OVER (PARTITION BY exchange, product, trading_day ORDER BY open_interest DESC, symbol) = 1
),
days AS (
    SELECT *, coalesce(symbol <> lag(symbol) OVER in_order, false) AS is_roll,
           lag(trading_day) OVER in_order AS old_day, lag(close_price) OVER in_order AS old_close
    FROM leaders
    WINDOW in_order AS (PARTITION BY exchange, product ORDER BY trading_day)
)
SELECT d.exchange, d.product, d.trading_day, d.symbol, d.close_price, is_roll,
       d.close_price * coalesce(product(if(is_roll, f.close_price / old_close, 1)) OVER later, 1) AS adjusted_close
FROM days AS d
LEFT JOIN futures AS f ON f.exchange = d.exchange AND f.symbol = d.symbol AND f.trading_day = d.old_day
WINDOW later AS (
    PARTITION BY d.exchange, d.product ORDER BY d.trading_day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
