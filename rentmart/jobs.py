"""Job registry. Each job takes a Spark session, a folder and job-specific options, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rentmart.customers import (
    activity,
    daily,
    health,
    kpis,
    leaving,
    release,
    retention,
    value,
    visits,
)
from rentmart.finance import commissions, rates, reconciliation
from rentmart.fraud import accounts, amounts, bots
from rentmart.learning import prices, reasons, risk, segments
from rentmart.models import jobs as models
from rentmart.models import keys
from rentmart.plans import (
    delivery,
    drift,
    incremental,
    loads,
    preview,
    publish,
    restart,
    warehouse,
)
from rentmart.quality import anomalies, audits, freshness, profile, quarantine, suites
from rentmart.reports import (
    attribution,
    briefing,
    cancellations,
    clicks,
    conversion,
    demand,
    partners,
    revenue,
)
from rentmart.streaming import bookings, hourly, matches, searches, sessions

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, tuple[Job, ...]] = {
    "Warehouse runs": (
        warehouse.warehouse_full_build,
        warehouse.warehouse_incremental_run,
        restart.warehouse_restart_after_stop,
        publish.warehouse_test_run,
        publish.warehouse_publish_gate,
        delivery.consumer_mart_delivery,
        preview.warehouse_change_preview,
        loads.source_load_merge,
        incremental.fct_bookings_incremental,
        incremental.fct_sessions_incremental,
        drift.incremental_drift,
        drift.incremental_state_changes,
        drift.lookback_coverage,
    ),
    "Single models": (
        models.stg_partners,
        models.stg_sessions,
        models.stg_searches,
        models.stg_bookings,
        models.stg_cancellations,
        models.int_partners,
        models.int_valid_sessions,
        models.int_valid_searches,
        models.int_valid_bookings,
        models.int_cancellations,
        models.dim_exchange_rates,
        models.dim_users,
        models.dim_partners,
        models.fct_bookings,
        models.fct_sessions,
        models.mart_funnel,
        keys.booking_surrogate_keys,
    ),
    "Data quality": (
        suites.dq_preparation_tests,
        suites.dq_core_tests,
        suites.dq_funnel_tests,
        audits.raw_defect_audit,
        profile.raw_column_profile,
        audits.orphan_references,
        freshness.source_freshness,
        anomalies.funnel_anomalies,
        quarantine.rejected_rows_quarantine,
        quarantine.high_value_load_gate,
    ),
    "Reports": (
        conversion.conversion_by_country_device,
        conversion.glossary_kpis_monthly,
        conversion.funnel_cube,
        partners.top_partners_90d,
        partners.partner_cancellation_outliers,
        partners.approx_ticket_percentiles,
        partners.rentals_in_progress,
        clicks.partner_click_to_booking,
        revenue.revenue_daily_trend,
        revenue.revenue_by_currency,
        cancellations.cancellation_impact,
        cancellations.rebooking_after_cancellation,
        cancellations.over_refunded_bookings,
        demand.destination_demand,
        demand.approx_frequent_routes,
        attribution.channel_removal_attribution,
        briefing.monthly_briefing,
    ),
    "Customer success": (
        daily.int_user_activity,
        daily.int_user_revenue,
        daily.customer_success_incremental_run,
        release.customer_success_release,
        health.fct_customer_health,
        health.customer_health_percentiles,
        kpis.mart_cs_kpis,
        activity.active_users_daily,
        activity.approx_active_users,
        retention.churn_retention_monthly,
        retention.churn_by_definition,
        leaving.cancellation_churn_monthly,
        retention.mart_cs_cohorts,
        value.cohort_ltv,
        value.user_lifetime_value,
        value.partner_lifetime_value,
        value.arpu_expansion_monthly,
        visits.sessionize_user_activity,
    ),
    "Finance": (
        rates.exchange_rate_seed_load,
        rates.fx_restatement,
        commissions.partner_history_scd2,
        commissions.commission_at_booking_time,
        reconciliation.revenue_reconciliation,
    ),
    "Fraud": (
        bots.suspect_sessions,
        bots.search_burst_sessions,
        accounts.same_day_booking_velocity,
        accounts.linked_account_groups,
        amounts.booking_amount_rolling_zscore,
        amounts.booking_amount_sigma_clipping,
    ),
    "Learned models": (
        risk.churn_risk_model,
        risk.cancellation_risk_model,
        risk.bot_session_model,
        reasons.cancellation_reason_from_notes,
        prices.search_price_anomalies,
        segments.customer_segments,
    ),
    "Streams": (
        searches.stream_search_dedup,
        searches.stream_search_burst_alerts,
        bookings.stream_fct_bookings_upsert,
        hourly.stream_hourly_revenue,
        matches.stream_booking_cancellation_match,
        sessions.stream_session_close,
        sessions.stream_sessionize_events,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for area_jobs in JOBS_BY_AREA.values() for job in area_jobs
}
