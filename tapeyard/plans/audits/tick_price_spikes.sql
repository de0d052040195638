-- Each priced tick against the lower median of up to five neighbours on each side.
WITH neighbourhoods AS (
    SELECT symbol, exchange, datetime, last_price, list_sort(list(last_price) OVER around) AS prices
    FROM tick_data
    WHERE last_price > 0 AND last_price < 1e15
    WINDOW around AS (
        PARTITION BY symbol, exchange ORDER BY datetime ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT * EXCLUDE (prices), prices[(len(prices) + 1) // 2] AS median_price, len(prices)::INTEGER AS neighbour_count
FROM neighbourhoods
WHERE neighbour_count >= 4 AND (last_price > 1.5 * median_price OR median_price > 1.5 * last_price)
