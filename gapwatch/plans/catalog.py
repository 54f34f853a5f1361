"""Every job by name, for the command line."""

from __future__ import annotations

from gapwatch.plans import accuracy, daily, digest, documents, forecast, history, hygiene, landing, outages, run_hours, schedules, shared_causes, warehouse, warehouse_faults
from gapwatch.streaming import closing, ingest, late_policy, latest

JOBS = {
    f.__name__: f
    for f in (
        daily.unexcused_failures,
        daily.latest_failure_per_table,
        daily.schedule_audit,
        daily.daily_verdict,
        daily.daily_text_alert,
        daily.daily_html_alert,
        daily.checked_html_alert,
        history.spec_verdict,
        history.spec_alert,
        history.backfill_verdicts,
        history.backfill_text_alerts,
        history.backfill_html_alerts,
        history.weekend_gated_alerts,
        history.findings_history,
        history.optional_registry_verdicts,
        history.check_presence_by_day,
        history.unchecked_registered_tables,
        history.partial_check_days,
        history.latest_check_if_failing,
        history.policy_comparison,
        history.recovered_failures,
        history.hidden_failures,
        history.time_ties,
        history.lag_sensitivity,
        history.consecutive_alert_streaks,
        history.excused_share_by_schedule,
        history.failure_reasons,
        history.table_reliability,
        history.weekday_failure_profile,
        history.suggest_gap_schedule,
        history.failures_by_schema,
        history.verdict_drift_from_late_rows,
        hygiene.check_row_quarantine,
        hygiene.duplicate_check_rows,
        hygiene.status_vocabulary,
        hygiene.late_checks,
        hygiene.registry_conflicts,
        hygiene.never_checked_tables,
        hygiene.unregistered_checked_tables,
        hygiene.check_run_window,
        hygiene.top_checked_tables,
        hygiene.approx_tables_per_day,
        hygiene.approx_load_delay_quantiles,
        schedules.cron_match_days,
        schedules.schedule_lint,
        schedules.next_excused_time,
        landing.ingest_check_csv,
        landing.ingest_registry_csv,
        landing.ingest_check_export,
        landing.export_schedule_audit,
        landing.export_alert_lists,
        landing.landing_file_audit,
        landing.registry_snapshot_changes,
        landing.truncated_schedule_impact,
        landing.verdicts_from_files,
        outages.table_outages,
        digest.alert_digest,
        warehouse.check_warehouse_tables,
        warehouse_faults.check_warehouse_faults,
        run_hours.alert_run_hour,
        shared_causes.tables_failing_together,
        documents.scan_verdicts,
        documents.verdict_doc_audit,
        forecast.failure_forecast,
        accuracy.forecast_accuracy,
        ingest.stream_ingest_check_log,
        closing.stream_daily_verdict,
        closing.stream_text_alerts,
        late_policy.stream_daily_verdict_late_policy,
        closing.stream_hourly_check_counts,
        latest.stream_latest_failure,
    )
}
