-- Partners with their activity, commission validity and commission tier.
SELECT *, partner_status = 'active' AS is_active_partner_flag,
       commission_rate_num BETWEEN 0.05 AND 0.30 AS is_valid_commission_flag,
       if(commission_rate_num < 0.10, 'low', if(commission_rate_num < 0.20, 'medium', 'high')) AS commission_tier_name
FROM stg_partners
