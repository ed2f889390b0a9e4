-- Searches at a human pace, in a human session, without a click on an unknown partner.
SELECT *, partner_id_clicked AS valid_partner_id
FROM search_intensity
WHERE nr_searches_5min < 50
  AND session_id IN (SELECT session_id FROM stg_sessions)
  AND (partner_id_clicked IS NULL OR partner_id_clicked IN (SELECT partner_id FROM stg_partners))
