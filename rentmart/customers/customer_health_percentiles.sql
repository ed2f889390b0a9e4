-- Each customer's percentile standing at the last month end.
SELECT user_id,
       100 * percent_rank() OVER (ORDER BY days_since_last_activity DESC) AS recency_score,
       100 * percent_rank() OVER (ORDER BY activity_30d) AS frequency_score,
       100 * percent_rank() OVER (ORDER BY revenue_30d) AS value_score,
       0.4 * recency_score + 0.3 * frequency_score + 0.3 * value_score AS health_score
FROM fct_customer_health
WHERE dt_reference = DATE '2025-03-31'
