-- Bookings with a rental period and an active partner, at the last known rate to BRL.
SELECT *,
       if(upper(trim(currency_code, ' ')) = 'BRL', 1, exchange_rate)::DECIMAL(18, 6) AS applied_fx_rate,
       true AS is_valid_date_flag,
       true AS is_valid_revenue_flag,
       true AS is_valid_partner_flag,
       total_amount_amt::DECIMAL(38, 2) * applied_fx_rate AS total_amount_brl_amt,
       daily_rate_amt::DECIMAL(38, 2) * applied_fx_rate AS daily_rate_brl_amt,
       applied_fx_rate IS NULL AS is_missing_fx_rate_flag,
       total_amount_amt > 15000 AS is_outlier_high_value_flag
FROM (
    SELECT *, partner_id AS valid_partner_id,
           (SELECT max({day: date_day, rate: r.exchange_rate}).rate
            FROM dim_exchange_rates AS r
            WHERE (from_currency_code, to_currency_code) = (upper(trim(currency_code, ' ')), 'BRL')
              AND date_day <= tsp_booked) AS exchange_rate
    FROM stg_bookings
    WHERE dt_dropoff >= dt_pickup AND partner_id IN (SELECT partner_id FROM int_partners WHERE is_active_partner_flag)
)
