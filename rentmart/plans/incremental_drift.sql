-- Fact rows that differ between the incremental tables and a full refresh.
WITH stored AS (
    SELECT 'fct_bookings' AS fact,
           booking_id AS row_id,
           total_amount_brl_amt AS brl,
           f::VARCHAR AS whole
    FROM fct_bookings_incremental AS f
    UNION ALL SELECT 'fct_sessions', session_id, total_revenue_amt, f::VARCHAR FROM fct_sessions_incremental AS f
), refreshed AS (
    SELECT 'fct_bookings' AS fact,
           booking_id AS row_id,
           total_amount_brl_amt AS brl,
           f::VARCHAR AS whole
    FROM fct_bookings_after_load AS f
    UNION ALL SELECT 'fct_sessions', session_id, total_revenue_amt, f::VARCHAR FROM fct_sessions_after_load AS f
)
SELECT fact, row_id,
       if(s.whole IS NULL, 'missing', if(r.whole IS NULL, 'obsolete', 'outdated')) AS drift,
       s.brl AS stored_brl, r.brl AS refreshed_brl
FROM stored AS s
FULL JOIN refreshed AS r USING (fact, row_id)
WHERE s.whole IS DISTINCT FROM r.whole
