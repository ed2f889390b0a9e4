-- Bookings whose exchange rate changes when the rate feed is merged in.
WITH merged AS (
    SELECT DISTINCT ON (date_day, from_currency_code) date_day,
           from_currency_code,
           exchange_rate AS rate
    FROM (SELECT * FROM exchange_rate_seed_load UNION ALL BY NAME SELECT * FROM dim_exchange_rates)
    WHERE to_currency_code = 'BRL'
    ORDER BY line_id DESC NULLS LAST, exchange_rate DESC
)
SELECT booking_id, currency, old_fx_rate, new_fx_rate,
       amount * old_fx_rate AS old_amount_brl,
       amount * new_fx_rate AS new_amount_brl
FROM (
    SELECT booking_id,
           upper(trim(currency_code, ' ')) AS currency,
           total_amount_amt::DECIMAL(38, 2) AS amount,
           applied_fx_rate AS old_fx_rate,
           (SELECT arg_max(rate, date_day) FROM merged
            WHERE from_currency_code = upper(trim(currency_code, ' ')) AND date_day <= tsp_booked) AS new_fx_rate
    FROM int_valid_bookings
)
WHERE currency <> 'BRL' AND old_fx_rate IS DISTINCT FROM new_fx_rate
