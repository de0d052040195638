-- Figures over each bar and the 19 before it.
WITH figures AS (
    SELECT symbol, exchange, "interval", datetime, close_price / lag(close_price) OVER recent AS close_ratio,
           count(*) OVER recent = 20 AS is_full,
           avg(close_price) OVER recent AS mean, stddev_pop(close_price) OVER recent AS deviation,
           max(high_price) OVER recent AS high, min(low_price) OVER recent AS low
    FROM bar_data
    WHERE COLUMNS('(high|low|close)_price') > 0 AND COLUMNS('(high|low|close)_price') < 1e15
    WINDOW recent AS (PARTITION BY symbol, exchange, "interval" ORDER BY datetime ROWS 19 PRECEDING)
)
SELECT symbol, exchange, "interval", datetime, close_ratio,
       if(is_full, mean, NULL) AS sma_20,
       if(is_full, mean + 2 * deviation, NULL) AS band_upper,
       if(is_full, mean - 2 * deviation, NULL) AS band_lower,
       if(is_full, high, NULL) AS channel_high,
       if(is_full, low, NULL) AS channel_low
FROM figures
