"""Named queries: each reads the panel tables in a folder and returns a result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per input table, and returns a DataFrame. They share one
cleaning definition, so they all agree on what the clean panel is. Queries
that must also write tables (ingestion, exports, model runs, streams) live
in :mod:`sevpanel.plans.jobs` and return what they wrote.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevpanel.operators import (
    cleaning,
    clustering,
    evaluation,
    exposure,
    features,
    profiling,
    revisions,
    severity,
    spatial,
    statistics,
    summaries,
    trends,
)
from sevpanel.plans import modeling
from sevpanel.sources.clean_store import stored_clean_panel
from sevpanel.sources.tables import PanelTables
from sevpanel.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC


def _tables(data_dir: str) -> PanelTables:
    return PanelTables(data_dir)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tables(data_dir).long(spark)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel of the folder's raw long table.

    It is cleaned once per input version and application and then read from
    the stored table (see :mod:`sevpanel.sources.clean_store`).
    """
    return stored_clean_panel(spark, _tables(data_dir).path("drought_long"),
                              lambda: cleaning.clean_panel(raw(spark, data_dir), SPEC), SPEC)


def non_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_baseline(clean(spark, data_dir), SPEC)


def drought_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows at exactly the levels ``D0`` to ``D4``."""
    return cleaning.filter_levels(clean(spark, data_dir), SPEC)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without the unused columns, week key parsed, before cap and dedupe."""
    return cleaning.parse_dates(cleaning.drop_columns(raw(spark, data_dir), spec=SPEC), SPEC)


# --- projections, filters, cleaning ---------------------------------------

def drop_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without the constant format code and the validity dates."""
    return cleaning.drop_columns(raw(spark, data_dir), spec=SPEC)


def cap_pop_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with population shares above 100 capped at 100."""
    return cleaning.cap_upper(raw(spark, data_dir), SPEC.pop_share, SPEC.cap)


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fully identical raw row once."""
    return cleaning.dedupe_rows(raw(spark, data_dir))


def parse_dates_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the week key read as a date, NULL when malformed."""
    return cleaning.parse_dates(raw(spark, data_dir), SPEC, strict=False)


def parse_dates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the week key read as a date; any malformed key fails the job."""
    return cleaning.parse_dates(raw(spark, data_dir), SPEC, strict=True)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel (the stored copy, built on first use)."""
    return clean(spark, data_dir)


def drop_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows other than the no-drought baseline (unknown levels kept)."""
    return non_baseline(spark, data_dir)


def filter_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows at exactly the levels D0 to D4."""
    return drought_rows(spark, data_dir)


def split_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-baseline rows tagged early (up to 2011) or late."""
    return cleaning.split_periods(non_baseline(spark, data_dir), SPEC)


def level_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with each level's index weight."""
    return cleaning.with_level_weight(clean(spark, data_dir), SPEC)


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with year, month and the year-month label."""
    return cleaning.with_calendar(clean(spark, data_dir), SPEC)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 10% Bernoulli sample of the non-baseline rows."""
    return cleaning.sample_rows(non_baseline(spark, data_dir), 0.1, 42)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 10% sample within each level D0 to D4."""
    return cleaning.stratified_sample(drought_rows(spark, data_dir), SPEC, 0.1, 42)


# --- summaries ---------------------------------------------------------------

def mean_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean affected area share across all areas per week."""
    return summaries.mean_by_date(non_baseline(spark, data_dir), SPEC)


def mean_by_date_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean area share per week and level D0 to D4."""
    return summaries.mean_by_date_level(drought_rows(spark, data_dir), SPEC)


def level_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, the level means side by side with running totals."""
    return summaries.level_stack(drought_rows(spark, data_dir), SPEC)


def mean_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shares by week, level and area, alone and combined, from one pass over the panel."""
    return summaries.mean_sets(non_baseline(spark, data_dir), SPEC)


def rank_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All areas ranked by mean affected area share."""
    return summaries.rank_entities(non_baseline(spark, data_dir), SPEC)


def top_five_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five areas with the highest mean affected area share."""
    return summaries.rank_entities(non_baseline(spark, data_dir), SPEC, n=5)


def bottom_five_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five areas with the lowest mean affected area share."""
    return summaries.rank_entities(non_baseline(spark, data_dir), SPEC, n=5, ascending=True)


def compare_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean area share beside mean population share per level."""
    return summaries.compare_measures(non_baseline(spark, data_dir), SPEC)


def entity_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean area share of each area at each level."""
    return summaries.entity_level_profile(non_baseline(spark, data_dir), SPEC)


def profile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas by levels D0 to D4, ranked by the row total."""
    return summaries.profile_matrix(drought_rows(spark, data_dir), SPEC)


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's mean share before and after 2011, ranked by the change."""
    return summaries.period_change(non_baseline(spark, data_dir), SPEC)


def state_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by the mean affected share of all their areas' rows."""
    return summaries.state_rank(non_baseline(spark, data_dir), SPEC)


def level_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's longest run of consecutive weeks at or above each level D0 to D4."""
    return summaries.level_duration(clean(spark, data_dir), SPEC)


# --- severity index ----------------------------------------------------------

def monthly_severity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted severity index per area and month, summed over the weeks."""
    return severity.monthly_severity_index(clean(spark, data_dir), SPEC)


def monthly_severity_index_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly severity index divided by the month's number of weeks."""
    return severity.monthly_severity_index(clean(spark, data_dir), SPEC, normalize=True)


def annual_severity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted severity index per area and year, summed over the weeks."""
    return severity.annual_severity_index(clean(spark, data_dir), SPEC)


def annual_index_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas by years of the annual index, ranked by each area's mean."""
    return severity.annual_index_matrix(annual_severity_index(spark, data_dir), SPEC)


def severity_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The animated monthly map's table: clamped index, legend level, frame."""
    return severity.severity_frames(monthly_severity_index(spark, data_dir), _tables(data_dir).areas(spark), SPEC,
                                    dates=clean(spark, data_dir).select(SPEC.date))


def severity_frames_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The animated map's table from the normalised monthly index."""
    monthly = monthly_severity_index_normalized(spark, data_dir).drop("n_dates")
    return severity.severity_frames(monthly, _tables(data_dir).areas(spark), SPEC, dates=clean(spark, data_dir).select(SPEC.date))


# --- statistics ----------------------------------------------------------------

def correlation_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of area and population share within each level D0 to D4."""
    return statistics.correlation_by_level(drought_rows(spark, data_dir), SPEC)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the four measures over all clean rows."""
    return statistics.correlation_matrix(clean(spark, data_dir), spec=SPEC)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of area share per level D0 to D4."""
    return statistics.box_stats(drought_rows(spark, data_dir), SPEC)


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics with approximate quartiles."""
    return statistics.box_stats_approx(drought_rows(spark, data_dir), SPEC)


def approx_area_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct areas per state."""
    return profiling.approx_entity_count(raw(spark, data_dir), SPEC)


# --- profiling and validation ------------------------------------------------------

def count_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct (area, week) pairs and distinct areas."""
    return profiling.count_keys(raw(spark, data_dir), SPEC)


def reconcile_companion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each companion measure's row count against the long panel's key count."""
    t = _tables(data_dir)
    return profiling.reconcile_counts(t.long(spark), t.wide(spark), SPEC)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the parsed raw panel."""
    return profiling.null_counts(_parsed(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of the measures before the cap."""
    return profiling.describe_measures(_parsed(spark, data_dir), SPEC)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after removing fully identical rows."""
    prepared = cleaning.cap_upper(_parsed(spark, data_dir), SPEC.pop_share, SPEC.cap)
    return profiling.duplicate_report(prepared)


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level strings of the clean panel with their row counts."""
    return profiling.distinct_levels(clean(spark, data_dir), SPEC)


def distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of the clean panel in ascending order."""
    return profiling.distinct_entities(clean(spark, data_dir), SPEC)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last week and the number of distinct weeks."""
    return profiling.date_coverage(clean(spark, data_dir), SPEC)


def companion_key_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(measure, area, week) keys present on one side only."""
    t = _tables(data_dir)
    return profiling.companion_key_reconcile(t.long(spark), t.wide(spark), SPEC)


def companion_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells where a companion disagrees with the long panel."""
    t = _tables(data_dir)
    return profiling.companion_value_check(t.long(spark), t.wide(spark), SPEC)


def companions_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The companion measures in long form."""
    return profiling.companions_to_long(_tables(data_dir).wide(spark), SPEC)


def share_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """(area, week) pairs that are incomplete or whose shares do not add up to 100."""
    return profiling.share_sum_check(clean(spark, data_dir), SPEC)


def incomplete_level_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(area, week) pairs lacking one or more levels."""
    return profiling.incomplete_level_sets(clean(spark, data_dir), SPEC)


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(area, week, level) keys with several clean rows."""
    return profiling.conflicting_keys(clean(spark, data_dir), SPEC)


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks an area skipped between its first and last report."""
    return profiling.missing_weeks(clean(spark, data_dir), SPEC)


def area_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel areas unknown to the register or in another state."""
    return profiling.area_reference_check(clean(spark, data_dir), _tables(data_dir).areas(spark), SPEC)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cannot be analysed, with the first reason that applies."""
    return cleaning.split_invalid(raw(spark, data_dir), SPEC)[1]


# --- revisions -------------------------------------------------------------

def latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning correction per (area, week, level)."""
    return revisions.latest_revisions(_tables(data_dir).revisions(spark), SPEC)


def revision_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much pending corrections would change each area's monthly severity index."""
    return revisions.revision_impact(clean(spark, data_dir), _tables(data_dir).revisions(spark), SPEC)


def revised_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel with the winning corrections applied, without writing it."""
    t = _tables(data_dir)
    return revisions.apply_revisions(clean(spark, data_dir), t.revisions(spark), t.areas(spark), SPEC)



# --- features and clustering ------------------------------------------------

def _models(spark: SparkSession, data_dir: str) -> modeling.ModelRun:
    return modeling.ModelRun(non_baseline(spark, data_dir), SPEC)


def feature_matrix_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the mean area share at D0 to D4."""
    return features.feature_matrix(non_baseline(spark, data_dir), SPEC, modeling.ALL_LEVELS.levels)


def feature_matrix_no_d0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, the mean area share at D1 to D4."""
    return features.feature_matrix(non_baseline(spark, data_dir), SPEC, modeling.NO_D0.levels)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the D0-D4 feature matrix."""
    return profiling.table_shape(feature_matrix_all_levels(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The D0-D4 features centred and scaled by their sample standard deviation."""
    return _models(spark, data_dir).standardized(modeling.ALL_LEVELS)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's cluster among four, on the standardised D0-D4 features."""
    return _models(spark, data_dir).clusters(modeling.ALL_LEVELS)


def kmeans_assign_no_d0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's cluster among three, on the standardised D1-D4 features."""
    return _models(spark, data_dir).clusters(modeling.NO_D0)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster of the four-cluster fit: size and raw mean features."""
    return _models(spark, data_dir).profiles(modeling.ALL_LEVELS)


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster of the four-cluster fit: standardised centre, four decimals."""
    return _models(spark, data_dir).centers(modeling.ALL_LEVELS)


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-cluster assignment with state codes and cluster names."""
    assigned = kmeans_assign(spark, data_dir)
    return clustering.label_clusters(assigned, _tables(data_dir).areas(spark), SPEC.entity,
                                     SPEC.state, modeling.ALL_LEVELS.k)


def radar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster profiles in long form with polar angles, for a radar chart."""
    profiles = cluster_profiles(spark, data_dir)
    return clustering.radar_profile(profiles, modeling.ALL_LEVELS.columns)


def radar_profile_no_d0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the three clusters found without D0 in long form, for a radar chart."""
    profiles = _models(spark, data_dir).profiles(modeling.NO_D0)
    return clustering.radar_profile(profiles, modeling.NO_D0.columns)


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the four-cluster assignment."""
    run = _models(spark, data_dir)
    return evaluation.silhouette(run.assignment(modeling.ALL_LEVELS), modeling.ALL_LEVELS.z_columns)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..10, with and without D0."""
    return _models(spark, data_dir).elbow()


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette for k = 2..6, with and without D0."""
    return _models(spark, data_dir).silhouette_sweep()


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette and WCSS of the final k under five seeds, with and without D0."""
    return _models(spark, data_dir).seed_stability()


def seed_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seed's assignment and silhouette, with and without D0."""
    return _models(spark, data_dir).seed_assignments()


def seed_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster centres reached under each seed, with and without D0."""
    return _models(spark, data_dir).seed_centers()


def assignment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand index between every pair of seeds, per variant."""
    return _models(spark, data_dir).agreement()


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters with and without D0 side by side, with fit quality and agreement."""
    return _models(spark, data_dir).ablation()


def state_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """States clustered into four by their mean share at D0 to D4."""
    run = modeling.ModelRun(non_baseline(spark, data_dir), SPEC, key=SPEC.state)
    return _named_states(run, modeling.ALL_LEVELS)


def state_clusters_no_d0(spark: SparkSession, data_dir: str) -> DataFrame:
    """States clustered into three by their mean share at D1 to D4."""
    run = modeling.ModelRun(non_baseline(spark, data_dir), SPEC, key=SPEC.state)
    return _named_states(run, modeling.NO_D0)


def _named_states(run: modeling.ModelRun, variant: modeling.Variant) -> DataFrame:
    return run.assignment(variant).select(SPEC.state, F.col("cluster").cast("int"),
                                          clustering.cluster_name(variant.k).alias("cluster_name"), *variant.columns)


def consensus_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas grouped by how often five seeds put them together, with and without D0."""
    return _models(spark, data_dir).consensus()


def state_monthly_severity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly severity index per state, the mean over its reporting areas."""
    return severity.state_monthly_severity_index(clean(spark, data_dir), SPEC)


def state_severity_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The animated state map's table: each state's monthly index clamped, with legend and frame."""
    monthly = state_monthly_severity_index(spark, data_dir).drop("n_areas")
    return severity.severity_frames(monthly, None, SPEC, key=SPEC.state, dates=clean(spark, data_dir).select(SPEC.date))


BY_STATE = replace(SPEC, entity=SPEC.state)


def state_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's mean share before and after 2011, ranked by the change."""
    return summaries.period_change(non_baseline(spark, data_dir), BY_STATE)


def state_profile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """States by levels D0 to D4, ranked by the row total."""
    return summaries.profile_matrix(drought_rows(spark, data_dir), BY_STATE, no_cells=0.0)


def state_annual_index_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """States by years of the annual index, ranked by each state's mean."""
    annual = severity.state_annual_severity_index(clean(spark, data_dir), SPEC)
    return severity.annual_index_matrix(annual, BY_STATE)


def weighted_mean_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean affected share per week, every row weighted by its area's land."""
    return summaries.weighted_mean_by_date(non_baseline(spark, data_dir), _tables(data_dir).areas(spark), "land_area_sqmi", SPEC)


# --- trends, neighbours and people ------------------------------------------------

def monthly_index_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's normalised index against the same calendar month of the area's other years."""
    return trends.index_anomalies(monthly_severity_index_normalized(spark, data_dir), SPEC)


def state_break_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods between which each state's drought level shifted, found from its yearly means."""
    return trends.break_years(non_baseline(spark, data_dir), SPEC)


def drought_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe areas among severe neighbours, month by month (local Moran statistic)."""
    return spatial.hot_spots(monthly_severity_index_normalized(spark, data_dir), _tables(data_dir).areas(spark), spec=SPEC)


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """People in drought by year and level, for the nation, its regions and states."""
    t = _tables(data_dir)
    return exposure.population_exposure(clean(spark, data_dir), t.areas(spark), t.states(spark), SPEC)


def rank_correlation_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of area and population share within each level D0 to D4."""
    return statistics.rank_correlation_by_level(drought_rows(spark, data_dir), SPEC)


def level_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """200 rows of each level D0 to D4, larger land areas likelier."""
    return cleaning.sample_exactly(drought_rows(spark, data_dir), 200, F.col("area_total"), SPEC)
