"""Registry of the jobs and standalone reports exposed by the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cohortkit.acquisition import (
    attribution,
    casual,
    channels,
    clicks,
    funnel,
    installs,
    lifetime_value,
    networks,
    placements,
    refresh,
    returns,
    rollups,
    spend,
    summary,
)
from cohortkit.activity import (
    bitmaps,
    cash_events,
    daily,
    session_merge,
    sessions,
    sketches,
)
from cohortkit.activity.first_events import update_first_events
from cohortkit.audiences.feeds import publish_audience
from cohortkit.features import (
    churn,
    observation,
    preferences,
    retention,
    titles,
    training_sets,
)
from cohortkit.features.installs import update_profile_features, update_value_features
from cohortkit.identity import hardware, id_map
from cohortkit.ingest import exports, mail, partner_reports
from cohortkit.ingest.spend import import_spend
from cohortkit.kpi import ads, annotations, apps, cash, report
from cohortkit.plans.acquisition_run import run_acquisition
from cohortkit.plans.export_run import run_export_import
from cohortkit.plans.housekeeping import (
    compact_tables,
    list_retired_folders,
    list_scratch_folders,
)
from cohortkit.plans.kpi_run import run_kpi_report
from cohortkit.privacy import audit, erasure
from cohortkit.quality import arrival, publishing
from cohortkit.revenue import entries, fraud, game_stats, partners, user_days
from cohortkit.scoring import (
    fitting,
    imported,
    predictions,
    segments,
    supplied_scores,
    supplied_segments,
)
from cohortkit.streaming import events
from cohortkit.streaming.exports import follow_exports

# Jobs take a workspace as their first argument. Groups and their jobs are in dependency order.
JOBS: dict[str, list[Callable]] = {
    "imports": [
        exports.import_exports,
        exports.purge_users,
        run_export_import,
        exports.audit_exports,
        mail.import_mail,
        partner_reports.import_installs,
        partner_reports.import_clicks,
        partner_reports.import_impressions,
        import_spend,
        imported.import_scores,
    ],
    "arrival checks": [
        arrival.check_gates,
        arrival.check_sources,
        arrival.check_hourly_coverage,
        arrival.check_install_volume,
    ],
    "identity and activity": [
        id_map.update_id_map,
        hardware.update_device_hardware,
        update_first_events,
        cash_events.extract_cash_events,
        sessions.update_device_sessions,
        session_merge.merge_device_sessions,
        sessions.update_web_sessions,
        daily.update_device_day,
        daily.update_device_lifetime,
        daily.update_user_activity,
        sketches.update_active_devices,
        bitmaps.update_activity_bitmaps,
    ],
    "revenue": [
        entries.update_entries,
        entries.update_net_revenue,
        user_days.update_user_day,
        user_days.update_user_day_game,
        game_stats.update_game_stats,
        partners.export_statements,
        fraud.update_fraud_alerts,
    ],
    "acquisition": [
        networks.update_network_aliases,
        installs.update_installs,
        installs.update_first_sources,
        clicks.retry_clicks,
        clicks.stamp_last_clicks,
        attribution.update_attribution,
        summary.update_device_summary,
        channels.update_channel_cohorts,
        casual.update_casual_cohorts,
        placements.update_device_sources,
        refresh.rebuild_device_totals,
        refresh.refresh_device_totals,
        rollups.update_campaign_roas,
        placements.update_placement_roas,
        rollups.update_install_rollup,
        rollups.update_payer_retention,
        rollups.update_predicted_value,
        spend.update_spend_rollup,
        spend.update_daily_cpi,
        returns.update_return_report,
        funnel.update_funnel,
        funnel.update_value_curve,
        lifetime_value.update_value_by_age,
        run_acquisition,
    ],
    "daily report": [
        cash.update_kpi_daily,
        cash.update_kpi_by_channel,
        apps.update_app_metrics,
        apps.update_product_metrics,
        ads.update_ad_revenue,
        publishing.check_metric_drops,
        publishing.check_forecasts,
        report.update_weekday_report,
        report.update_rate_report,
        report.update_weekly_history,
        report.update_month_to_date,
        report.update_ads_to_date,
        annotations.update_notes,
        annotations.annotate_drops,
        annotations.add_note,
        run_kpi_report,
    ],
    "features and scores": [
        churn.update_churn_features,
        churn.update_churn_history,
        retention.update_registration_features,
        retention.update_session_features,
        titles.update_title_features,
        retention.update_first_deposit_features,
        update_value_features,
        update_profile_features,
        observation.update_observation_features,
        preferences.update_play_preferences,
        training_sets.update_feature_groups,
        training_sets.build_device_set,
        predictions.train_churn_model,
        predictions.score_churn,
        predictions.train_retention_model,
        predictions.score_retention,
        predictions.report_retention_scores,
        predictions.train_value_model,
        predictions.score_value,
        segments.segment_players,
        segments.tier_players,
        fitting.fit_churn_forest,
        fitting.fit_segment_models,
        supplied_scores.register_model,
        supplied_scores.score_with_supplied_models,
        supplied_segments.register_segment_models,
        supplied_segments.segment_with_supplied_models,
    ],
    "audiences and privacy": [
        publish_audience,
        erasure.erase_requested,
        erasure.mask_requested_events,
        erasure.erase_requested_phones,
        audit.audit_erasure,
        compact_tables,
        list_retired_folders,
        list_scratch_folders,
    ],
    "streams": [
        events.follow_sessions,
        events.follow_hourly_counts,
        events.follow_cash_events,
        events.follow_id_combinations,
        events.follow_trailing_active,
        follow_exports,
    ],
}
REPORT_PACKAGES = (
    "acquisition",
    "activity",
    "audiences",
    "features",
    "identity",
    "ingest",
    "kpi",
    "plans",
    "privacy",
    "quality",
    "revenue",
    "scoring",
    "streaming",
)


@cache
def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover reports: public ``(spark, data_dir)`` functions that need no output directory."""
    packages = (
        importlib.import_module(f"cohortkit.{name}") for name in REPORT_PACKAGES
    )
    module_names = (
        m.name
        for p in packages
        for m in pkgutil.iter_modules(p.__path__, f"{p.__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
