-- Each trading day of a series' life with the latest bar dated on or before it.
WITH closes AS (
    SELECT symbol, exchange, datetime, close_price
    FROM bar_data
    WHERE "interval" = 'd' AND close_price > 0 AND close_price < 1e15
),
lives AS (SELECT symbol, exchange, min(datetime)::DATE AS born, max(datetime)::DATE AS ended FROM closes GROUP BY ALL),
days AS (
    SELECT DISTINCT symbol, exchange, trading_day
    FROM lives JOIN trading_sessions USING (exchange)
    WHERE trading_day BETWEEN born AND ended
)
SELECT days.*, close_price, datetime AS source_dt, datetime::DATE < trading_day AS is_filled
FROM days
ASOF JOIN closes
  ON closes.symbol = days.symbol AND closes.exchange = days.exchange AND (trading_day + 1)::TIMESTAMP > datetime
