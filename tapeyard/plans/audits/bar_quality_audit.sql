-- NaN counts as the greatest double, so it fails every upper bound.
WITH judged AS (
    SELECT symbol, exchange, "interval", datetime,
           least(open_price, high_price, low_price, close_price) <= 0
               OR greatest(open_price, high_price, low_price, close_price) >= 1e15 AS bad_price,
           least(volume, turnover, open_interest) < 0
               OR greatest(volume, turnover, open_interest) >= 1e15 AS bad_quantity,
           NOT bad_price AND (open_price NOT BETWEEN low_price AND high_price
                              OR close_price NOT BETWEEN low_price AND high_price) AS bad_range,
           datetime <> CASE WHEN "interval" = '1m' THEN date_trunc('minute', datetime)
                            WHEN "interval" = '1h' THEN date_trunc('hour', datetime)
                            WHEN "interval" IN ('d', 'w') THEN date_trunc('day', datetime) END AS off_grid
    FROM bar_data
)
SELECT symbol, exchange, "interval", datetime, rule
FROM judged UNPIVOT (is_broken FOR rule IN (bad_price, bad_quantity, bad_range, off_grid))
WHERE is_broken
