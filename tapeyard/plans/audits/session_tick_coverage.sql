-- Ticks placed in their sessions, and each series compared with its exchange's whole calendar.
WITH placed AS (
    SELECT t.symbol, t.exchange, datetime, open_dt,
           epoch_us(datetime) - epoch_us(lag(datetime) OVER same_session) AS silence
    FROM tick_data AS t
    LEFT JOIN trading_sessions AS s ON s.exchange = t.exchange AND datetime >= open_dt AND datetime < close_dt
    WINDOW same_session AS (PARTITION BY t.symbol, t.exchange, open_dt ORDER BY datetime)
),
series AS (
    SELECT symbol, exchange, min(datetime) AS earliest, max(datetime) AS latest,
           count(*) AS tick_count, count(*) FILTER (open_dt IS NULL) AS off_session_ticks,
           count(DISTINCT open_dt) AS sessions_recorded, max(silence) FILTER (open_dt IS NOT NULL) AS silence
    FROM placed
    GROUP BY symbol, exchange
),
missed AS (
    SELECT symbol, exchange, count(*) AS n
    FROM series JOIN trading_sessions USING (exchange) ANTI JOIN placed USING (symbol, exchange, open_dt)
    WHERE open_dt > earliest AND close_dt <= latest
    GROUP BY ALL
)
SELECT symbol, exchange, tick_count, off_session_ticks, sessions_recorded,
       coalesce(n, 0) AS sessions_missed, silence AS longest_silence_us
FROM series LEFT JOIN missed USING (symbol, exchange)
