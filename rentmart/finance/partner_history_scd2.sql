-- The periods in which a partner's commission, tier and status did not change.
WITH changes AS (
    SELECT *
    FROM (
        SELECT DISTINCT partner_id,
               updated_at,
               {rate: commission_rate, tier: lower(tier), status: lower(status)} AS terms
        FROM raw_partners
    )
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY partner_id ORDER BY updated_at NULLS FIRST)
)
SELECT partner_id,
       (row_number() OVER history)::INT AS version_no,
       terms.rate AS commission_rate_num,
       if(terms.rate < 0.10, 'low', if(terms.rate < 0.20, 'medium', 'high')) AS commission_tier_name,
       terms.tier AS tier_name,
       terms.status AS partner_status,
       if(version_no = 1, NULL, updated_at) AS valid_from,
       lead(updated_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY partner_id ORDER BY updated_at NULLS FIRST)
