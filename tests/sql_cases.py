"""Mapping from each query that has a SQL equivalent to its reference SQL statement."""

from paysieve.plans import (
    audits,
    audits_sql,
    dashboard,
    dashboard_sql,
    entities,
    entities_sql,
    features,
    features_sql,
    feedback,
    feedback_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    scoring,
    scoring_sql,
    training,
    training_sql,
    velocity,
    velocity_sql,
)

SQL_BY_QUERY = {
    audits.audit_transactions: audits_sql.RULE_HITS,
    audits.hourly_bursts: audits_sql.HOURLY_BURSTS,
    audits.audit_rule_backtest: audits_sql.RULE_BACKTEST,
    audits.validate_uploads: audits_sql.UPLOAD_VALIDATION,
    audits.clean_uploads: audits_sql.CLEAN_UPLOADS,
    audits.audit_uploads: audits_sql.UPLOAD_HITS,
    audits.append_detections: audits_sql.DETECTIONS,
    dashboard.live_feed: dashboard_sql.LIVE_FEED,
    dashboard.fraud_feed: dashboard_sql.FRAUD_FEED,
    dashboard.priority_alerts: dashboard_sql.PRIORITY_ALERTS,
    dashboard.user_timelines: dashboard_sql.USER_TIMELINES,
    dashboard.search_transactions: dashboard_sql.SAVED_SEARCHES,
    dashboard.trim_feature_log: dashboard_sql.TRIMMED_FEATURE_LOG,
    dashboard.flagged_feature_lookup: dashboard_sql.FLAGGED_FEATURES,
    dashboard.amount_drift_stream: dashboard_sql.AMOUNT_DRIFT,
    dashboard.verdict_totals_stream: dashboard_sql.VERDICT_TOTALS,
    entities.entity_risk_flags: entities_sql.ENTITY_RISK_FLAGS,
    entities.shared_entities: entities_sql.SHARED_ENTITIES,
    entities.fraud_rings: entities_sql.FRAUD_RINGS,
    entities.ring_exposure: entities_sql.RING_EXPOSURE,
    entities.distance_from_center: entities_sql.CENTER_DISTANCES,
    entities.travel_speed: entities_sql.TRAVEL_SPEEDS,
    entities.shared_entity_stream: entities_sql.SHARED_ENTITY_ALERTS,
    entities.blocklisted_ip_stream: entities_sql.BLOCKLIST_MARKS,
    entities.travel_alert_stream: entities_sql.TRAVEL_ALERTS,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.user_profiles: features_sql.USER_PROFILES,
    features.terminal_fraud_rates: features_sql.TERMINAL_FRAUD_RATES,
    features.deviation_features: features_sql.DEVIATION_FEATURES,
    features.running_velocity: features_sql.RUNNING_VELOCITY,
    features.merge_stored_features: features_sql.MERGED_FEATURE_TABLES,
    features.training_features: features_sql.TRAINING_FEATURES,
    features.trailing_features: features_sql.TRAILING_FEATURES,
    features.serving_features: features_sql.SERVING_FEATURES,
    feedback.expand_recent_feedback: feedback_sql.EXPANDED_RECENT_FEEDBACK,
    feedback.confirm_labels: feedback_sql.CONFIRMED_LABELS,
    feedback.apply_feedback_edits: feedback_sql.EDITED_FEEDBACK,
    feedback.unscored_transactions: feedback_sql.UNSCORED_TRANSACTIONS,
    feedback.merge_feedback: feedback_sql.MERGED_HISTORY,
    feedback.archive_scored_stream: feedback_sql.ARCHIVED_VERDICTS,
    ingest.parse_payloads: ingest_sql.PARSED_PAYLOADS,
    ingest.dedupe_transactions: ingest_sql.FIRST_AND_LAST_DELIVERIES,
    ingest.hydrate_notices: ingest_sql.HYDRATED_NOTICES,
    ingest.load_history_files: ingest_sql.LOADED_HISTORY,
    ingest.hydrate_notices_stream: ingest_sql.LIVE_PAYLOADS,
    ingest.payload_cache_stream: ingest_sql.WRITE_EVICTIONS,
    ingest.suppress_redelivery_stream: ingest_sql.PASSED_DELIVERIES,
    ingest.heuristic_alert_stream: ingest_sql.HEURISTIC_ALERTS,
    models.score_stored_model: models_sql.STORED_MODEL_SCORES,
    models.ensemble_scores: models_sql.ENSEMBLE_SCORES,
    models.explain_transactions: models_sql.TOP_CONTRIBUTIONS,
    models.feature_importance: models_sql.FEATURE_IMPORTANCE,
    models.threshold_sweep: models_sql.THRESHOLD_SWEEP,
    models.classification_metrics: models_sql.CLASSIFICATION_METRICS,
    models.ranking_metrics: models_sql.RANKING_METRICS,
    models.validate_stored_model: models_sql.CLASS_REPORT,
    models.evaluate_ensemble: models_sql.ENSEMBLE_EVALUATION,
    models.promote_model: models_sql.MODEL_COMPARISON,
    models.model_swap_stream: models_sql.SCHEDULED_MODEL_SCORES,
    scoring.hybrid_verdicts: scoring_sql.HYBRID_VERDICTS,
    scoring.explain_flagged_payments: scoring_sql.FLAGGED_PAYMENT_CONTRIBUTIONS,
    scoring.recent_verdicts: scoring_sql.RECENT_VERDICTS,
    scoring.user_summary: scoring_sql.USER_SUMMARY,
    scoring.score_transaction_stream: scoring_sql.ON_TIME_VERDICTS,
    scoring.score_on_arrival_stream: scoring_sql.VERDICTS_ON_ARRIVAL,
    scoring.lookup_verdicts: scoring_sql.EDITED_TRANSACTION_LOOKUPS,
    scoring.shadow_score_stream: scoring_sql.SHADOW_VERDICTS,
    scoring.score_notice_stream: scoring_sql.WINDOW_VERDICTS,
    training.time_split: training_sql.TIME_SPLIT,
    training.class_balance: training_sql.CLASS_BALANCE,
    training.robust_scale: training_sql.SCALED_AMOUNTS,
    training.minority_neighbours: training_sql.NEAREST_FRAUDS,
    training.prepare_training_sets: training_sql.PREPARED_SET_SIZES,
    velocity.trailing_velocity: velocity_sql.TRAILING_VELOCITY,
    velocity.sliding_velocity: velocity_sql.SLIDING_VELOCITY,
    velocity.late_arrivals: velocity_sql.LATE_ARRIVALS,
    velocity.trailing_velocity_stream: velocity_sql.ON_TIME_TRAILING_VELOCITY,
    velocity.window_state_stream: velocity_sql.WINDOW_STATE,
}
