"""Registry of CLI jobs. Each subcommand is named after its job function."""

from cellmood.plans.cleaning import pruning, transforms, values
from cellmood.plans.features import (
    cell_kpis,
    cell_rows,
    coverage,
    matrix,
    snapshots,
    summaries,
    train_test,
)
from cellmood.plans.loading import deliveries, ingest, stored
from cellmood.plans.modeling import (
    baselines,
    experiments,
    explaining,
    scorer,
    scoring,
    splitting,
    validation,
)
from cellmood.plans.quality import audits, correlations, estimates, label_reports
from cellmood.plans.sessions import activity, daily
from cellmood.streaming import network, sessions, subscribers

BATCH_JOBS = (
    scoring.score_from_raw_exports,
    scoring.train_and_score,
    scoring.score_with_sessions,
    scorer.train_scorer,
    scorer.score_new_subscribers,
    explaining.explain_subscriber_scores,
    explaining.category_label_rates,
    scoring.fit_scoring_model,
    scoring.write_subscriber_scores,
    ingest.ingest_raw_exports,
    deliveries.upsert_cell_kpis,
    deliveries.refresh_train_features,
    stored.build_from_stored_tables,
    values.parse_usage_numbers,
    values.cast_measures_to_integers,
    values.fill_and_split_dates,
    values.fill_kpi_medians,
    values.split_label,
    transforms.zscore_snapshot_measures,
    transforms.encode_categories,
    transforms.apply_saved_cleaning,
    pruning.drop_constant_columns,
    pruning.drop_incomplete_columns,
    snapshots.prepare_snapshots,
    cell_kpis.prepare_cell_kpis,
    cell_kpis.score_cell_availability,
    cell_rows.subscriber_cell_features,
    coverage.key_coverage,
    matrix.build_train_features,
    matrix.build_test_features,
    matrix.build_features_with_sessions,
    train_test.build_train_test,
    train_test.reload_saved_matrices,
    summaries.subscriber_stats,
    summaries.attach_usage_stats,
    summaries.subscriber_month_summary,
    summaries.trial_run_first_rows,
    daily.voice_daily_rollup,
    daily.data_daily_rollup,
    daily.join_voice_sessions,
    daily.join_data_sessions,
    activity.daily_activity_features,
    activity.session_network_quality,
    activity.reconcile_usage_and_sessions,
    audits.profile_columns,
    audits.repeated_key_audit,
    audits.usage_without_kpis,
    audits.train_test_comparison,
    correlations.snapshot_correlations,
    correlations.kpi_correlations,
    correlations.feature_correlations,
    label_reports.class_balance,
    label_reports.csi_by_category,
    label_reports.cell_csi_ranking,
    label_reports.bad_internet_by_label,
    estimates.approx_kpi_medians,
    estimates.approx_distinct_counts,
    estimates.approx_cell_subscribers,
    estimates.approx_heavy_keys,
    splitting.ordered_holdout,
    splitting.assign_folds,
    splitting.assign_subscriber_folds,
    splitting.upsample_minority,
    baselines.roc_curve,
    baselines.roc_auc_by_measure,
    baselines.approx_feature_auc,
    baselines.top_target_correlations,
    validation.assemble_features,
    validation.fit_boosted_trees,
    validation.early_stopping_curve,
    validation.cross_validate,
    validation.holdout_roc_curve,
    validation.fold_importances,
    validation.top_importances,
    validation.ensemble_predict,
    experiments.out_of_fold_subscriber_scores,
    experiments.compare_upsampled_fit,
    experiments.refit_on_top_features,
)

# Maps each streaming job to the function that reads the current state of its output table.
STREAM_JOBS = {
    sessions.start_session_ingest: sessions.read_ingest_ledger,
    sessions.start_data_days: sessions.read_data_days,
    sessions.start_voice_data_days: sessions.read_voice_data_days,
    network.start_cell_kpis: network.read_cell_kpis,
    network.start_usage_with_kpis: network.read_usage_with_kpis,
    subscribers.start_subscriber_stats: subscribers.read_subscriber_stats,
    subscribers.start_subscriber_scores: subscribers.read_subscriber_scores,
}
