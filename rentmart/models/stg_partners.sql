-- The latest version of each partner.
SELECT partner_id,
       lower(partner_name) AS partner_name,
       upper(country) AS country_code,
       lower(tier) AS tier_name,
       lower(status) AS partner_status,
       commission_rate AS commission_rate_num,
       created_at AS tsp_created,
       updated_at AS tsp_updated, contact_email AS email
FROM (SELECT DISTINCT * FROM raw_partners)
QUALIFY updated_at IS NOT DISTINCT FROM max(updated_at) OVER (PARTITION BY partner_id)
