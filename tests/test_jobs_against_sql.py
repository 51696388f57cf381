"""Tests that compare each job expressible in SQL against its DuckDB reference query."""

import pytest

from ridecast.plans import (
    candidates,
    candidates_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
)
from ridecast.streaming import jobs, jobs_sql
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    exploration.weather_row_counts: exploration_sql.WEATHER_ROW_COUNTS,
    exploration.season_box_summary: exploration_sql.SEASON_BOX_SUMMARY,
    exploration.season_outlier_hours: exploration_sql.SEASON_OUTLIER_HOURS,
    exploration.temperature_count_grid: exploration_sql.TEMPERATURE_COUNT_GRID,
    exploration.time_count_grid: exploration_sql.TIME_COUNT_GRID,
    exploration.exploration_report: exploration_sql.PANEL_USAGE,
    ingest.load_training_csv: ingest_sql.TRAINING_RECORDS,
    ingest.rejected_csv_lines: ingest_sql.REJECTED_LINES,
    ingest.infer_csv_types: ingest_sql.INFERRED_TYPES,
    ingest.merge_resent_hours: ingest_sql.LATEST_HOURS,
    quality.training_row_checks: quality_sql.RULE_VIOLATIONS,
    quality.category_level_check: quality_sql.CATEGORY_LEVELS,
    features.labelled_training_table: features_sql.LABELLED_HOURS,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.log_targets: features_sql.LOG_TARGETS,
    features.normalization_stats: features_sql.SCALING_BY_FOLD,
    features.training_design_matrix: features_sql.TRAINING_DESIGN_MATRIX,
    features.scoring_design_matrix: features_sql.SCORING_DESIGN_MATRIX,
    features.tree_features: features_sql.TREE_FEATURES,
    features.assign_folds: features_sql.HASHED_FOLDS,
    candidates.candidate_fold_metrics: candidates_sql.FOLD_METRICS,
    candidates.candidate_metric_summary: candidates_sql.METRIC_SUMMARY,
    candidates.best_candidates: candidates_sql.BEST_CANDIDATES,
    candidates.candidate_errors_by_area: candidates_sql.ERRORS_BY_AREA,
    candidates.candidate_audit: candidates_sql.CANDIDATE_AUDIT,
    candidates.stack_table: candidates_sql.STACK_TABLE,
    jobs.stream_csv_ingest: jobs_sql.FILE_TOTALS,
    jobs.stream_daily_demand: jobs_sql.DAILY_DEMAND,
    jobs.stream_candidate_metrics: jobs_sql.CANDIDATE_METRICS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, duck, job):
    assert_matches_sql(job(spark, data_dir), duck, SQL_BY_JOB[job])
