"""Jobs that write result tables.

Every job takes the folder of input tables and an output folder, writes its
tables with overwrite semantics (a rerun replaces them, never appends) and
returns what it wrote read back from storage. Results go to parquet under
the output folder, one sub-folder per table.

The ``*_run`` functions with a ``(spark, data_dir)`` signature pick a fresh
output folder under the session's shared work folder
(:func:`sevpanel.session.new_run_dir`) and return the main table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevpanel.operators import cleaning, clustering, companions, evaluation, features, history, outlook, profiling, revisions
from sevpanel.operators import severity, statistics, summaries
from sevpanel.plans import modeling
from sevpanel.session import materialize, new_run_dir, path_exists
from sevpanel.sources import corrected_panel, partitioned
from sevpanel.sources.partitioned import YEAR
from sevpanel.sources.clean_store import read_clean_panel, stored_clean_panel, write_clean_panel
from sevpanel.sources.delivery import read_delivery
from sevpanel.sources.schemas import CLEAN_SCHEMA, RAW_SCHEMA, WIDE_SCHEMA
from sevpanel.sources.sinks import read_result, write_result
from sevpanel.sources.tables import PanelTables
from sevpanel.spec import DEFAULT_SPEC, PanelSpec


def _t(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def shared_clean_panel(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean panel of a data folder, cleaned once per input version and shared."""
    tables = PanelTables(data_dir)
    return stored_clean_panel(spark, tables.path("drought_long"),
                              lambda: cleaning.clean_panel(tables.long(spark), spec), spec)


def ingest_clean_panel(spark: SparkSession, data_dir: str, out_dir: str,
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Read the raw panel with its declared schema, clean it and write ``clean_panel``."""
    raw = PanelTables(data_dir).long(spark)
    return write_clean_panel(cleaning.clean_panel(raw, spec), _t(out_dir, "clean_panel"), spec)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, out_dir: str,
                            spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write unusable raw rows to ``quarantine`` and clean the rest into ``clean_panel``.

    Rows are tagged in one pass; valid plus quarantined rows equal the input.
    """
    raw = PanelTables(data_dir).long(spark)
    valid, invalid = cleaning.split_invalid(raw, spec)
    write_result(invalid, _t(out_dir, "quarantine"))
    write_clean_panel(cleaning.clean_panel(valid, spec), _t(out_dir, "clean_panel"), spec)
    return read_result(spark, _t(out_dir, "quarantine"))


def raw_panel_audit(spark: SparkSession, data_dir: str, out_dir: str,
                    spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the audit report of the raw panel as ``raw_panel_audit``."""
    raw = PanelTables(data_dir).long(spark)
    path = write_result(profiling.raw_panel_audit(raw, spec).coalesce(1), _t(out_dir, "raw_panel_audit"))
    return read_result(spark, path)


def monthly_index_export(spark: SparkSession, data_dir: str, out_dir: str,
                         spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean the raw panel and write the monthly index partitioned by year.

    Partitioning by year lets readers of a period skip the other years'
    files. The rows with an unparseable week land in the NULL-year partition.
    """
    raw = PanelTables(data_dir).long(spark)
    monthly = severity.monthly_severity_index(cleaning.clean_panel(raw, spec), spec)
    # Rebalancing keeps a year's rows together but splits a year too large for one task.
    path = write_result(monthly.hint("rebalance", F.col("year")), _t(out_dir, "monthly_severity_index"),
                        partition_by=["year"])
    back = read_result(spark, path)
    return back.select(spec.entity, F.col("year").cast("int"), "month", "year_month", "severity_index")


def period_change_report(spark: SparkSession, data_dir: str, out_dir: str,
                         spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean the raw panel and write each area's ranked early/late change."""
    raw = PanelTables(data_dir).long(spark)
    rows = cleaning.drop_baseline(cleaning.clean_panel(raw, spec), spec)
    path = write_result(summaries.period_change(rows, spec), _t(out_dir, "period_change"))
    return read_result(spark, path)


def publish_clusters(run: modeling.ModelRun, variant: modeling.Variant, areas: DataFrame,
                     out_dir: str) -> DataFrame:
    """Write one variant's area clusters, profiles, centres, silhouette and model.

    Tables: ``assignments`` (area, state, cluster, name, raw features),
    ``profiles``, ``centers``, ``silhouette`` and ``model``, with which
    :func:`sevpanel.operators.clustering.score` gives other profiles the
    published cluster numbers.
    """
    spark = run.spark
    spec = run.spec
    fit = run.fit(variant)
    labelled = clustering.label_clusters(fit.assigned, areas, spec.entity, spec.state, variant.k)
    table = labelled.join(fit.assigned.select(spec.entity, *variant.columns), spec.entity).select(
        spec.entity, spec.state, "cluster", "cluster_name", *variant.columns)
    base = _t(out_dir, variant.name)
    write_result(table, _t(base, "assignments"))
    write_result(run.profiles(variant), _t(base, "profiles"))
    write_result(run.centers(variant), _t(base, "centers"))
    score, n, k = evaluation.silhouette_value(fit.assigned, variant.z_columns)
    write_result(spark.createDataFrame([(variant.name, score, n, k, fit.wcss)],
                                       "variant string, silhouette double, n_areas bigint, "
                                       "n_clusters int, wcss double"), _t(base, "silhouette"))
    write_result(clustering.model_table(spark, run.scaler(variant), fit.centers), _t(base, "model"))
    return read_result(spark, _t(base, "assignments"))


def cluster_profiles_variant(spark: SparkSession, data_dir: str, out_dir: str, variant_name: str,
                             spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    tables = PanelTables(data_dir)
    rows = cleaning.drop_baseline(shared_clean_panel(spark, data_dir, spec), spec)
    run = modeling.ModelRun(rows, spec)
    return publish_clusters(run, modeling.VARIANTS[variant_name], tables.areas(spark), out_dir)


def yearly_cluster_moves(spark: SparkSession, data_dir: str, out_dir: str,
                         spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the cluster that each area's profile of each year falls into.

    The D0-D4 clusters are published first, from whole-period profiles; the
    years are scored with that saved model, so their clusters compare with the
    area's own (``home_cluster``).
    """
    variant = modeling.ALL_LEVELS
    home = cluster_profiles_variant(spark, data_dir, out_dir, variant.name, spec)
    rows = cleaning.drop_baseline(shared_clean_panel(spark, data_dir, spec), spec)
    dated = rows.where(F.col(spec.date).isNotNull()).withColumn(YEAR, F.year(spec.date).cast("int"))
    yearly = features.feature_matrix(dated, spec, variant.levels, key=[spec.entity, YEAR])
    scored = clustering.score(yearly, read_result(spark, _t(_t(out_dir, variant.name), "model")))
    moves = scored.join(home.select(spec.entity, F.col("cluster").alias("home_cluster")), spec.entity, "left").select(
        spec.entity, YEAR, *variant.columns, "cluster", clustering.cluster_name(variant.k).alias("cluster_name"),
        "home_cluster", (F.col("cluster") != F.col("home_cluster")).alias("moved"))
    return read_result(spark, write_result(moves, _t(out_dir, "yearly_cluster_moves")))


def repair_panel_gaps(spark: SparkSession, data_dir: str, out_dir: str,
                      spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the clean panel with its gaps filled from the companion tables."""
    tables = PanelTables(data_dir)
    clean = shared_clean_panel(spark, data_dir, spec)
    repaired = companions.repair_gaps(clean, tables.wide(spark), tables.areas(spark), spec)
    return write_clean_panel(repaired, _t(out_dir, "repaired_panel"), spec)


def weekly_drought_status(spark: SparkSession, data_dir: str, out_dir: str,
                          spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write each state's percent of land at or above each level, week by week, with its changes."""
    areas = PanelTables(data_dir).areas(spark)
    status = severity.weekly_status(shared_clean_panel(spark, data_dir, spec), areas, spec)
    return read_result(spark, write_result(status, _t(out_dir, "weekly_drought_status")))


def revision_merge(spark: SparkSession, data_dir: str, table_dir: str,
                   spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Apply the winning corrections to the stored clean panel at ``table_dir``.

    The table is year-partitioned (:func:`write_clean_panel`); when it does
    not exist yet it is first built from the raw panel. Only the years the
    winning corrections fall in are read, merged and overwritten. Rerunning
    with the same corrections leaves the table unchanged.
    """
    tables = PanelTables(data_dir)
    if not path_exists(spark, table_dir):
        write_clean_panel(shared_clean_panel(spark, data_dir, spec), table_dir, spec)
    winners = revisions.latest_revisions(tables.revisions(spark), spec)
    rows = revisions.winners_as_panel_rows(winners, tables.areas(spark), spec)
    rows = materialize(rows.withColumn(YEAR, F.year(spec.date).cast("int")))
    years = partitioned.batch_years(rows)
    if years:
        current = partitioned.read_years(spark, table_dir, CLEAN_SCHEMA, years)
        merged = revisions.apply_winners(current.select(*CLEAN_SCHEMA.fieldNames(), YEAR), rows, spec)
        partitioned.replace_years(merged, table_dir, spec.date)
    return read_clean_panel(spark, table_dir)


def panel_history(spark: SparkSession, data_dir: str, out_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write every value the panel has had as ``panel_history``, partitioned by year."""
    tables = PanelTables(data_dir)
    values = history.panel_history(shared_clean_panel(spark, data_dir, spec), tables.revisions(spark), tables.areas(spark), spec)
    dated = values.withColumn(YEAR, F.year(spec.date).cast("int")).hint("rebalance", F.col(YEAR))
    path = write_result(dated, _t(out_dir, "panel_history"), partition_by=[YEAR])
    return read_result(spark, path).drop(YEAR)


def corrections_on_read(spark: SparkSession, data_dir: str, table: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Store the panel and its corrections side by side; returns the panel with all of them applied.

    Each source's corrections are a batch. All but the last are folded into
    the stored years, which changes nothing for readers.
    """
    tables = PanelTables(data_dir)
    revs, areas = tables.revisions(spark), tables.areas(spark)
    corrected_panel.create(shared_clean_panel(spark, data_dir, spec), table, spec)
    sources = sorted(r[0] for r in revs.select("source").distinct().collect())  # a handful of kinds
    for i, source in enumerate(sources):
        if i and i == len(sources) - 1:
            corrected_panel.compact(spark, table, spec)
        corrected_panel.add_corrections(revs.where(F.col("source") == source), areas, table, source, spec)
    return corrected_panel.read_corrected(spark, table, spec)


def drought_outlook(spark: SparkSession, data_dir: str, out_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write every area's four-week forecasts as ``outlook``, and their errors as ``skill``."""
    forecasts = outlook.drought_outlook(shared_clean_panel(spark, data_dir, spec), spec)
    written = read_result(spark, write_result(forecasts, _t(out_dir, "outlook")))
    write_result(outlook.forecast_skill(written), _t(out_dir, "skill"))
    return written


def yearly_quartiles(spark: SparkSession, data_dir: str, out_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write a quantile sketch for each level and month as ``sketches``; returns the quartiles of each level and year."""
    rows = cleaning.filter_levels(shared_clean_panel(spark, data_dir, spec), spec)
    path = write_result(statistics.monthly_sketches(rows, spec), _t(out_dir, "sketches"))
    return statistics.period_quartiles(read_result(spark, path), [spec.level, "year"])


def load_deliveries(spark: SparkSession, panel: str, companions_: Mapping[str, str], out_dir: str,
                    spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Read the panel and its companions from CSV deliveries and write ``clean_panel``.

    ``companions_`` maps each measure to its delivery. Whether their counts
    match the panel is written as ``companion_counts``; it never stops the run.
    """
    raw = read_delivery(spark, panel, RAW_SCHEMA)
    wide = reduce(DataFrame.unionByName, [
        read_delivery(spark, path, WIDE_SCHEMA).withColumn("measure", F.lit(name)) for name, path in companions_.items()])
    write_result(profiling.reconcile_counts(raw, wide, spec), _t(out_dir, "companion_counts"))
    return write_clean_panel(cleaning.clean_panel(raw, spec), _t(out_dir, "clean_panel"), spec)


FULL_RUN_RESULTS = (
    "ingest_clean_panel", "raw_panel_audit", "reconcile_companion_counts", "null_counts",
    "describe_measures", "duplicate_report", "distinct_levels", "date_coverage", "mean_by_date",
    "level_stack", "rank_entities", "compare_measures", "profile_matrix", "correlation_by_level",
    "correlation_matrix", "box_stats", "period_change", "monthly_severity_index",
    "annual_index_matrix", "severity_frames", "cluster_profiles_all_levels", "cluster_profiles_no_d0",
)


def full_analysis(spark: SparkSession, data_dir: str, out_dir: str,
                  spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Run the whole analysis from the raw tables and write every result.

    The raw panel is cleaned once and written; every later step reads that
    table, so the deduplication shuffle happens once. The audit is written
    next, and the NULL counts and duplicate report are read off it instead of
    scanning the raw panel again; the plain means share one pass too. The steps
    run in order. Each result is written
    with overwrite under ``out_dir/<result>``, so a rerun after a stop
    replaces partial output. Returns a manifest of (result, row count).
    """
    tables = PanelTables(data_dir)
    raw = tables.long(spark)
    raw_parsed = cleaning.parse_dates(cleaning.drop_columns(raw, spec=spec), spec)
    clean = write_clean_panel(cleaning.clean_panel(raw, spec), _t(out_dir, "ingest_clean_panel"), spec)
    non_base = cleaning.drop_baseline(clean, spec)
    drought = cleaning.filter_levels(clean, spec)
    means = materialize(summaries.mean_sets(non_base, spec))
    areas = tables.areas(spark)
    monthly = severity.monthly_severity_index(clean, spec)
    audit_path = write_result(profiling.raw_panel_audit(raw, spec).coalesce(1),
                              _t(out_dir, "raw_panel_audit"))
    audit = read_result(spark, audit_path)
    steps = {
        "reconcile_companion_counts": lambda: profiling.reconcile_counts(raw, tables.wide(spark), spec),
        "null_counts": lambda: profiling.null_counts_from_audit(audit, spec),
        "describe_measures": lambda: profiling.describe_measures(raw_parsed, spec),
        "duplicate_report": lambda: profiling.duplicate_report_from_audit(audit),
        "distinct_levels": lambda: profiling.distinct_levels(clean, spec),
        "date_coverage": lambda: profiling.date_coverage(clean, spec),
        "mean_by_date": lambda: summaries.mean_by_date(means.where("by = 'date'"), spec),
        "level_stack": lambda: summaries.level_stack(cleaning.filter_levels(means.where("by = 'date_level'"), spec), spec),
        "rank_entities": lambda: summaries.rank_entities(means.where("by = 'entity'"), spec),
        "compare_measures": lambda: summaries.compare_measures(means.where("by = 'level'"), spec),
        "profile_matrix": lambda: summaries.profile_matrix(cleaning.filter_levels(means.where("by = 'entity_level'"), spec), spec),
        "correlation_by_level": lambda: statistics.correlation_by_level(drought, spec),
        "correlation_matrix": lambda: statistics.correlation_matrix(clean, spec=spec),
        "box_stats": lambda: statistics.box_stats(drought, spec),
        "period_change": lambda: summaries.period_change(non_base, spec),
        "monthly_severity_index": lambda: monthly,
        "annual_index_matrix": lambda: severity.annual_index_matrix(
            severity.annual_severity_index(clean, spec), spec),
        "severity_frames": lambda: severity.severity_frames(
            read_result(spark, _t(out_dir, "monthly_severity_index")), areas, spec),
    }
    counts = {"ingest_clean_panel": clean.count(), "raw_panel_audit": audit.count()}
    for name, step in steps.items():
        counts[name] = read_result(spark, write_result(step(), _t(out_dir, name))).count()
    run = modeling.ModelRun(non_base, spec)
    for variant in modeling.VARIANTS.values():
        name = f"cluster_profiles_{variant.name}"
        counts[name] = publish_clusters(run, variant, areas, _t(out_dir, name)).count()
    manifest = spark.createDataFrame([(name, int(counts[name])) for name in FULL_RUN_RESULTS],
                                     "result string, n_rows bigint")
    write_result(manifest.coalesce(1), _t(out_dir, "manifest"))
    return read_result(spark, _t(out_dir, "manifest"))


# --- (spark, data_dir) entry points that write under a fresh run folder ---------

def ingest_clean_panel_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw panel and write it; returns the written table."""
    return ingest_clean_panel(spark, data_dir, new_run_dir(spark, "ingest_clean_panel"))


def quarantine_invalid_rows_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarantined and clean rows; returns the quarantined rows."""
    return quarantine_invalid_rows(spark, data_dir, new_run_dir(spark, "quarantine_invalid_rows"))


def raw_panel_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw panel audit; returns the report."""
    return raw_panel_audit(spark, data_dir, new_run_dir(spark, "raw_panel_audit"))


def monthly_index_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the year-partitioned monthly index; returns the written table."""
    return monthly_index_export(spark, data_dir, new_run_dir(spark, "monthly_index_export"))


def period_change_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranked period change; returns the written table."""
    return period_change_report(spark, data_dir, new_run_dir(spark, "period_change_report"))


def cluster_profiles_all_levels_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four-cluster D0-D4 clustering; returns the area assignments."""
    return cluster_profiles_variant(spark, data_dir, new_run_dir(spark, "clusters"), "all_levels")


def cluster_profiles_no_d0_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three-cluster D1-D4 clustering; returns the area assignments."""
    return cluster_profiles_variant(spark, data_dir, new_run_dir(spark, "clusters"), "no_d0")


def yearly_cluster_moves_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the D0-D4 clusters and score every year with them; returns the yearly clusters."""
    return yearly_cluster_moves(spark, data_dir, new_run_dir(spark, "yearly_cluster_moves"))


def repair_panel_gaps_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete the clean panel from its companions in a fresh folder; returns the repaired panel."""
    return repair_panel_gaps(spark, data_dir, new_run_dir(spark, "repair_panel_gaps"))


def weekly_drought_status_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly status of the states into a fresh folder; returns it."""
    return weekly_drought_status(spark, data_dir, new_run_dir(spark, "weekly_drought_status"))


def panel_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel's history into a fresh folder; returns it."""
    return panel_history(spark, data_dir, new_run_dir(spark, "panel_history"))


def corrections_on_read_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store panel and corrections side by side in a fresh folder; returns the corrected panel."""
    return corrections_on_read(spark, data_dir, new_run_dir(spark, "corrections_on_read"))


def drought_outlook_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write forecasts and their errors into a fresh folder; returns the forecasts."""
    return drought_outlook(spark, data_dir, new_run_dir(spark, "drought_outlook"))


def yearly_quartiles_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly quantile sketches into a fresh folder; returns yearly quartiles."""
    return yearly_quartiles(spark, data_dir, new_run_dir(spark, "yearly_quartiles"))


def revision_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a clean panel table and merge the corrections into it; returns the table."""
    return revision_merge(spark, data_dir, f"{new_run_dir(spark, 'revision_merge')}/clean_panel")


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole analysis into a fresh folder; returns the manifest."""
    return full_analysis(spark, data_dir, new_run_dir(spark, "full_analysis"))


# --- streams -------------------------------------------------------------------

def write_partitioned_clean_panel(spark: SparkSession, data_dir: str, table: str,
                                  spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Copy the clean panel into a year-partitioned table, the layout the streams update."""
    write_clean_panel(shared_clean_panel(spark, data_dir, spec), table, spec)


def weekly_ingest_stream_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw panel into a fresh clean panel table; returns the table."""
    from sevpanel.streaming.ingest import weekly_ingest

    run = new_run_dir(spark, "weekly_ingest_stream")
    return weekly_ingest(spark, PanelTables(data_dir).path("drought_long"), _t(run, "clean_panel"),
                         _t(run, "_progress"))


def streaming_monthly_index_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw panel into a fresh monthly index table; returns the index."""
    from sevpanel.streaming.monthly_index import streaming_monthly_index

    run = new_run_dir(spark, "streaming_monthly_index")
    return streaming_monthly_index(spark, PanelTables(data_dir).path("drought_long"),
                                   _t(run, "clean_panel"), _t(run, "monthly_index"), _t(run, "_progress"))


def index_change_stream_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw panel into changes of the monthly index; returns the current index."""
    from sevpanel.streaming.index_changes import stream_index_changes

    run = new_run_dir(spark, "index_change_stream")
    return stream_index_changes(spark, PanelTables(data_dir).path("drought_long"), _t(run, "changes"), _t(run, "_progress"))


def revision_stream_upsert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean panel table, then stream the corrections into it; returns the table."""
    from sevpanel.streaming.revisions import revision_stream_upsert

    tables = PanelTables(data_dir)
    run = new_run_dir(spark, "revision_stream_upsert")
    panel = _t(run, "clean_panel")
    write_partitioned_clean_panel(spark, data_dir, panel)
    return revision_stream_upsert(spark, tables.path("drought_revisions"), panel, _t(run, "winners"),
                                  tables.areas(spark), _t(run, "_progress"))
