-- Prices from each minute's ticks; volume and turnover from the rises of their running totals.
WITH steps AS (
    SELECT symbol, exchange, datetime AS moment, last_price, open_interest,
           greatest(coalesce(volume - lag(volume) OVER in_order, 0), 0) AS volume_rise,
           greatest(coalesce(turnover - lag(turnover) OVER in_order, 0), 0) AS turnover_rise
    FROM tick_data
    WHERE last_price > 0 AND last_price < 1e15
      AND volume >= 0 AND volume < 1e15 AND turnover >= 0 AND turnover < 1e15
    WINDOW in_order AS (PARTITION BY symbol, exchange ORDER BY datetime)
)
SELECT symbol, exchange, date_trunc('minute', moment) AS datetime, '1m' AS "interval",
       sum(volume_rise) AS volume, sum(turnover_rise) AS turnover, arg_max(open_interest, moment) AS open_interest,
       arg_min(last_price, moment) AS open_price, max(last_price) AS high_price,
       min(last_price) AS low_price, arg_max(last_price, moment) AS close_price, count(*) AS tick_count
FROM steps
GROUP BY ALL
