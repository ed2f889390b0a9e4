-- All exchange rates with upper-case codes.
SELECT * REPLACE (upper(from_currency_code) AS from_currency_code, upper(to_currency_code) AS to_currency_code)
FROM exchange_rates
