-- The exchange rates with the rate feed merged in.
WITH feed AS (
    SELECT date_day, from_currency_code, to_currency_code, arg_max(exchange_rate, line_id) AS exchange_rate
    FROM exchange_rate_seed_load WHERE is_valid
    GROUP BY ALL
)
SELECT * FROM dim_exchange_rates ANTI JOIN feed USING (date_day, from_currency_code, to_currency_code)
UNION ALL SELECT * FROM feed
