-- Sound minute bars grouped by clock hour.
WITH minutes AS (
    SELECT * RENAME (datetime AS moment)
    FROM bar_data
    WHERE "interval" = '1m' AND COLUMNS('_price') > 0 AND COLUMNS('_price') < 1e15
      AND volume >= 0 AND volume < 1e15 AND turnover >= 0 AND turnover < 1e15
)
SELECT symbol, exchange, date_trunc('hour', moment) AS datetime, '1h' AS "interval",
       sum(volume) AS volume, sum(turnover) AS turnover, arg_max(open_interest, moment) AS open_interest,
       arg_min(open_price, moment) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, moment) AS close_price, count(*) AS minute_count
FROM minutes
GROUP BY ALL
