"""Every query with reference SQL gives the same rows as DuckDB on the same tables."""

import pytest

from sevpanel.plans import queries as q
from sevpanel.plans import reference_sql as sql
from tests.conftest import compare_with_sql, sf_dir

PAIRS = {
    "drop_unused_columns": (q.drop_unused_columns, sql.DROP_UNUSED_COLUMNS),
    "cap_pop_pct": (q.cap_pop_pct, sql.CAP_POP_PCT),
    "dedupe_rows": (q.dedupe_rows, sql.DEDUPE_ROWS),
    "parse_dates_lenient": (q.parse_dates_lenient, sql.PARSE_DATES_LENIENT),
    "clean_panel": (q.clean_panel, sql.INGEST_CLEAN_PANEL),
    "drop_baseline": (q.drop_baseline, sql.DROP_BASELINE),
    "filter_levels": (q.filter_levels, sql.FILTER_LEVELS),
    "split_periods": (q.split_periods, sql.SPLIT_PERIODS),
    "level_weights": (q.level_weights, sql.LEVEL_WEIGHTS),
    "calendar_columns": (q.calendar_columns, sql.CALENDAR_COLUMNS),
    "mean_by_date": (q.mean_by_date, sql.MEAN_BY_DATE),
    "mean_by_date_level": (q.mean_by_date_level, sql.MEAN_BY_DATE_LEVEL),
    "level_stack": (q.level_stack, sql.LEVEL_STACK),
    "rank_entities": (q.rank_entities, sql.RANK_ENTITIES),
    "top_five_entities": (q.top_five_entities, sql.TOP_FIVE_ENTITIES),
    "bottom_five_entities": (q.bottom_five_entities, sql.BOTTOM_FIVE_ENTITIES),
    "state_rank": (q.state_rank, sql.STATE_RANK),
    "compare_measures": (q.compare_measures, sql.COMPARE_MEASURES),
    "entity_level_profile": (q.entity_level_profile, sql.ENTITY_LEVEL_PROFILE),
    "profile_matrix": (q.profile_matrix, sql.PROFILE_MATRIX),
    "period_change": (q.period_change, sql.PERIOD_CHANGE),
    "monthly_severity_index": (q.monthly_severity_index, sql.MONTHLY_SEVERITY_INDEX),
    "monthly_severity_index_normalized": (q.monthly_severity_index_normalized,
                                          sql.MONTHLY_SEVERITY_INDEX_NORMALIZED),
    "annual_severity_index": (q.annual_severity_index, sql.ANNUAL_SEVERITY_INDEX),
    "annual_index_matrix": (q.annual_index_matrix, sql.ANNUAL_INDEX_MATRIX),
    "severity_frames": (q.severity_frames, sql.SEVERITY_FRAMES),
    "severity_frames_normalized": (q.severity_frames_normalized, sql.SEVERITY_FRAMES_NORMALIZED),
    "correlation_by_level": (q.correlation_by_level, sql.CORRELATION_BY_LEVEL),
    "correlation_matrix": (q.correlation_matrix, sql.CORRELATION_MATRIX),
    "box_stats": (q.box_stats, sql.BOX_STATS),
    "count_keys": (q.count_keys, sql.COUNT_KEYS),
    "reconcile_companion_counts": (q.reconcile_companion_counts, sql.RECONCILE_COMPANION_COUNTS),
    "null_counts": (q.null_counts, sql.NULL_COUNTS),
    "describe_measures": (q.describe_measures, sql.DESCRIBE_MEASURES),
    "duplicate_report": (q.duplicate_report, sql.DUPLICATE_REPORT),
    "distinct_levels": (q.distinct_levels, sql.DISTINCT_LEVELS),
    "distinct_areas": (q.distinct_areas, sql.DISTINCT_AREAS),
    "date_coverage": (q.date_coverage, sql.DATE_COVERAGE),
    "companion_key_reconcile": (q.companion_key_reconcile, sql.COMPANION_KEY_RECONCILE),
    "companion_value_check": (q.companion_value_check, sql.COMPANION_VALUE_CHECK),
    "companions_to_long": (q.companions_to_long, sql.COMPANIONS_TO_LONG),
    "share_sum_check": (q.share_sum_check, sql.SHARE_SUM_CHECK),
    "incomplete_level_sets": (q.incomplete_level_sets, sql.INCOMPLETE_LEVEL_SETS),
    "conflicting_keys": (q.conflicting_keys, sql.CONFLICTING_KEYS),
    "missing_weeks": (q.missing_weeks, sql.MISSING_WEEKS),
    "area_reference_check": (q.area_reference_check, sql.AREA_REFERENCE_CHECK),
    "quarantine_rows": (q.quarantine_rows, sql.QUARANTINE_INVALID_ROWS),
    "latest_revisions": (q.latest_revisions, sql.LATEST_REVISIONS),
    "revision_impact_report": (q.revision_impact_report, sql.REVISION_IMPACT),
    "level_duration": (q.level_duration, sql.LEVEL_DURATION),
    "revised_panel": (q.revised_panel, sql.REVISION_MERGE),
    "state_monthly_severity_index": (q.state_monthly_severity_index, sql.STATE_MONTHLY_SEVERITY_INDEX),
    "state_severity_frames": (q.state_severity_frames, sql.STATE_SEVERITY_FRAMES),
    "state_period_change": (q.state_period_change, sql.STATE_PERIOD_CHANGE),
    "state_profile_matrix": (q.state_profile_matrix, sql.STATE_PROFILE_MATRIX),
    "state_annual_index_matrix": (q.state_annual_index_matrix, sql.STATE_ANNUAL_INDEX_MATRIX),
    "weighted_mean_by_date": (q.weighted_mean_by_date, sql.WEIGHTED_MEAN_BY_DATE),
    "feature_matrix_all_levels": (q.feature_matrix_all_levels, sql.FEATURE_MATRIX_ALL_LEVELS),
    "feature_matrix_no_d0": (q.feature_matrix_no_d0, sql.FEATURE_MATRIX_NO_D0),
    "table_shape": (q.table_shape, sql.TABLE_SHAPE),
    "mean_sets": (q.mean_sets, sql.MEAN_SETS),
    "monthly_index_anomalies": (q.monthly_index_anomalies, sql.MONTHLY_INDEX_ANOMALIES),
    "drought_hot_spots": (q.drought_hot_spots, sql.HOT_SPOTS),
    "population_exposure": (q.population_exposure, sql.POPULATION_EXPOSURE),
    "rank_correlation_by_level": (q.rank_correlation_by_level, sql.RANK_CORRELATION_BY_LEVEL),
}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, name, sf):
    func, text = PAIRS[name]
    folder = sf_dir(sf)
    df = func(spark, folder)
    compare_with_sql(df, text, folder)


def test_standardized_features_match_sql(spark):
    folder = sf_dir("sf0.001")
    compare_with_sql(q.standardize_features(spark, folder), sql.STANDARDIZE_FEATURES, folder)
