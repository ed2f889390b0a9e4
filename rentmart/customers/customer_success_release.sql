-- The test results of the five customer-success tables, and whether each is published.
SELECT model, row_count, revenue_brl, row_count - nr_keys AS duplicate_rows, null_rows, out_of_range_rows,
       if(duplicate_rows + null_rows + out_of_range_rows = 0, 'published', 'blocked') AS decision,
       if(decision = 'published', row_count, 0) AS published_rows
FROM (
    SELECT 'int_user_activity', count(*), NULL, count(DISTINCT (user_id, dt_date)),
           count(*) FILTER ((user_id || dt_date || nr_sessions || nr_searches) IS NULL),
           count(*) FILTER (nr_sessions < 0)
    FROM int_user_activity
    UNION ALL
    SELECT 'int_user_revenue', count(*), ifnull(sum(gross_revenue), 0), count(DISTINCT (user_id, dt_date)),
           count(*) FILTER (
               (user_id || dt_date || gross_revenue || net_revenue || nr_bookings || nr_completed_bookings) IS NULL
           ),
           count(*) FILTER (gross_revenue < 0 OR net_revenue < 0)
    FROM int_user_revenue
    UNION ALL
    SELECT 'fct_customer_health', count(*), ifnull(sum(revenue_30d), 0), count(DISTINCT (user_id, dt_reference)),
           count(*) FILTER (
               (user_id || dt_reference || activity_7d || activity_30d || bookings_30d || revenue_30d) IS NULL
           ),
           count(*) FILTER (least(activity_7d, activity_30d, revenue_30d, health_score) < 0 OR health_score > 100)
    FROM fct_customer_health
    UNION ALL
    SELECT 'mart_cs_cohorts', count(*), NULL, count(DISTINCT (cohort_month, period_index)),
           count(*) FILTER (cohort_month IS NULL OR period_index + cohort_size + retained_users IS NULL),
           count(*) FILTER (revenue_per_user < 0)
    FROM mart_cs_cohorts
    UNION ALL
    SELECT 'mart_cs_kpis', count(*), ifnull(sum(expansion_revenue), 0), count(DISTINCT dt_date),
           count(*) FILTER (dt_date IS NULL OR active_users IS NULL OR expansion_revenue IS NULL),
           count(*) FILTER (least(active_users, arpu, ltv_avg, churn_rate) < 0 OR churn_rate > 1)
    FROM mart_cs_kpis
) AS findings (model, row_count, revenue_brl, nr_keys, null_rows, out_of_range_rows)
