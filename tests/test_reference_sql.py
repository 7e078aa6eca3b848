"""Each exact job against its reference SQL, on a regular folder and the odd one."""

import pytest

from courtcast.plans import baseline, feature_jobs, labels, linear_models
from tests import oracle

CASES = {
    "holdout_ols_tiers": (linear_models.holdout_ols_tiers, linear_models.HOLDOUT_OLS_TIERS_SQL, 4),
    "in_season_tier_forecast": (linear_models.in_season_tier_forecast, linear_models.IN_SEASON_TIER_FORECAST_SQL, 4),
    "team_code_normalize": (labels.team_code_normalize, labels.TEAM_CODE_NORMALIZE_SQL, 6),
    "current_team_lines": (labels.current_team_lines, labels.CURRENT_TEAM_LINES_SQL, 6),
    "current_player_lines": (labels.current_player_lines, labels.CURRENT_PLAYER_LINES_SQL, 6),
    "stage_to_tier": (labels.stage_to_tier, labels.STAGE_TO_TIER_SQL, 6),
    "current_stage_labels": (labels.current_stage_labels, labels.CURRENT_STAGE_LABELS_SQL, 6),
    "label_agreement_check": (labels.label_agreement_check, labels.LABEL_AGREEMENT_CHECK_SQL, 6),
    "label_quota_check": (labels.label_quota_check, labels.LABEL_QUOTA_CHECK_SQL, 6),
    "standing_tiers": (labels.standing_tiers, labels.STANDING_TIERS_SQL, 6),
    "efficiency_rank": (labels.efficiency_rank, labels.EFFICIENCY_RANK_SQL, 6),
    "player_line_quarantine": (labels.player_line_quarantine, labels.PLAYER_LINE_QUARANTINE_SQL, 6),
    "player_columns_drop": (feature_jobs.player_columns_drop, feature_jobs.PLAYER_COLUMNS_DROP_SQL, 6),
    "team_columns_drop": (feature_jobs.team_columns_drop, feature_jobs.TEAM_COLUMNS_DROP_SQL, 6),
    "eligible_player_lines": (feature_jobs.eligible_player_lines, feature_jobs.ELIGIBLE_PLAYER_LINES_SQL, 6),
    "weighted_team_means": (feature_jobs.weighted_team_means, feature_jobs.WEIGHTED_TEAM_MEANS_SQL, 6),
    "weighted_team_means_skip": (feature_jobs.weighted_team_means_skip, feature_jobs.WEIGHTED_TEAM_MEANS_SKIP_SQL, 6),
    "feature_join_raw": (feature_jobs.feature_join_raw, feature_jobs.FEATURE_JOIN_RAW_SQL, 6),
    "season_features_build": (feature_jobs.season_features_build, feature_jobs.SEASON_FEATURES_BUILD_SQL, 6),
    "train_holdout_split": (feature_jobs.train_holdout_split, feature_jobs.TRAIN_HOLDOUT_SPLIT_SQL, 6),
    "unmatched_team_seasons": (feature_jobs.unmatched_team_seasons, feature_jobs.UNMATCHED_TEAM_SEASONS_SQL, 6),
    "selected_interaction_terms": (feature_jobs.selected_interaction_terms, feature_jobs.SELECTED_INTERACTION_TERMS_SQL, 6),
    "baseline_tier_forecast": (baseline.baseline_tier_forecast, baseline.BASELINE_TIER_FORECAST_SQL, 6),
    "score_rmse": (baseline.score_rmse, baseline.SCORE_RMSE_SQL, 6),
    "tier_accuracy_overall": (baseline.tier_accuracy_overall, baseline.TIER_ACCURACY_OVERALL_SQL, 6),
    "tier_recall_by_actual": (baseline.tier_recall_by_actual, baseline.TIER_RECALL_BY_ACTUAL_SQL, 6),
    "sorted_tier_report": (baseline.sorted_tier_report, baseline.SORTED_TIER_REPORT_SQL, 6),
    "model_leaderboard": (baseline.model_leaderboard, baseline.MODEL_LEADERBOARD_SQL, 6),
    "tier_accuracy_matrix": (baseline.tier_accuracy_matrix, baseline.TIER_ACCURACY_MATRIX_SQL, 6),
    "tier_confusion_matrix": (baseline.tier_confusion_matrix, baseline.TIER_CONFUSION_MATRIX_SQL, 6),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder_name):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    fn, sql, places = CASES[name]
    oracle.compare(fn(spark, folder), sql, folder, places)
