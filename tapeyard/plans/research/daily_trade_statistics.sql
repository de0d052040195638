-- Each sound tick compared with the one before it on the same date.
WITH steps AS (
    SELECT symbol, exchange, datetime::DATE AS tick_date, last_price,
           greatest(coalesce(volume - lag(volume) OVER in_order, 0), 0) AS size,
           ln(last_price / lag(last_price) OVER in_order) AS log_return,
           lag(bid_price_1) OVER in_order AS bid, lag(ask_price_1) OVER in_order AS ask,
           CASE WHEN ask > 0 AND ask < 1e15 AND last_price >= ask THEN 'buy'
                WHEN bid > 0 AND bid < 1e15 AND last_price <= bid THEN 'sell' END AS side
    FROM tick_data
    WHERE last_price > 0 AND last_price < 1e15 AND volume >= 0 AND volume < 1e15
    WINDOW in_order AS (PARTITION BY symbol, exchange, datetime::DATE ORDER BY datetime)
)
SELECT symbol, exchange, tick_date, count(*) AS tick_count, sum(size) AS traded_volume,
       sum(size * last_price) / nullif(sum(size), 0) AS vwap,
       sum(if(side = 'buy', size, 0)) AS buy_volume, sum(if(side = 'sell', size, 0)) AS sell_volume,
       sqrt(coalesce(sum(log_return * log_return), 0)) AS realized_volatility
FROM steps
GROUP BY ALL
