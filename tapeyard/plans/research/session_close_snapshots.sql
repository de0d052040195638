-- The latest tick within the 24 hours up to each close.
SELECT symbol, exchange, close_dt, datetime AS tick_dt, epoch_us(close_dt) - epoch_us(datetime) AS age_us,
       last_price, bid_price_1, ask_price_1, bid_volume_1, ask_volume_1, volume, open_interest
FROM tick_data JOIN trading_sessions USING (exchange)
WHERE datetime BETWEEN close_dt - INTERVAL 24 HOUR AND close_dt
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, close_dt ORDER BY datetime DESC) = 1
