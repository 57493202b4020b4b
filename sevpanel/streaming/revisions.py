"""Apply the corrections feed, read as a stream, to the clean panel table.

The winning correction per (area, week key, level) is kept in its own
year-partitioned table. For each micro-batch the stored winners of the keys
it touches are combined with the batch and the winner is picked again
(latest ``revised_at``, then largest ``revision_id``), so arrival order
never matters and a redelivered or superseded correction changes nothing.
Keys whose winner changed are applied to the panel first and recorded as
winners second: if the job stops in between, the replayed batch applies the
same winners again, which is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevpanel.functions.dates import parse_date_key
from sevpanel.operators.revisions import apply_winners, latest_revisions, revision_key, winners_as_panel_rows
from sevpanel.session import materialize
from sevpanel.sources.schemas import CLEAN_SCHEMA, REVISIONS_SCHEMA
from sevpanel.spec import DEFAULT_SPEC, PanelSpec
from sevpanel.sources import partitioned as tables
from sevpanel.sources.partitioned import YEAR

WINNER_SCHEMA = REVISIONS_SCHEMA  # stored without ``note``; read with this schema it is NULL


def _winner_columns(spec: PanelSpec) -> list[str]:
    return [*revision_key(spec), "revision_id", "revised_at", "source", *spec.measures]


def apply_revision_batch(batch: DataFrame, panel_table: str, winners_table: str, areas: DataFrame,
                         spec: PanelSpec = DEFAULT_SPEC) -> None:
    spark = batch.sparkSession
    key = revision_key(spec)
    cols = _winner_columns(spec)
    year = F.year(parse_date_key(F.col(spec.date_key), spec.date_format)).cast("int")
    incoming = materialize(batch.select(*cols).withColumn(YEAR, year))
    years = tables.batch_years(incoming)
    stored = tables.read_years(spark, winners_table, WINNER_SCHEMA, years)
    keys = incoming.select(*key).distinct()
    candidates = incoming
    prior = None
    if stored is not None:
        prior = stored.select(*cols, YEAR).join(keys, key, "left_semi")
        candidates = candidates.unionByName(prior)
    winners = latest_revisions(candidates, spec).select(*cols).withColumn(YEAR, year)
    if prior is not None:
        changed = winners.join(prior.select(*key, "revision_id"), [*key, "revision_id"], "left_anti")
    else:
        changed = winners
    changed = materialize(changed)
    if changed.isEmpty():
        return
    rows = winners_as_panel_rows(changed.drop(YEAR), areas, spec).withColumn(
        YEAR, F.year(spec.date).cast("int"))
    panel_years = tables.batch_years(rows)
    current = tables.read_years(spark, panel_table, CLEAN_SCHEMA, panel_years)
    if current is None:
        merged = rows
    else:
        merged = apply_winners(current.select(*CLEAN_SCHEMA.fieldNames(), YEAR), rows, spec)
    tables.replace_years(merged, panel_table, spec.date)
    if stored is None:
        updated = changed
    else:
        updated = stored.select(*cols, YEAR).join(changed.select(*key), key, "left_anti").unionByName(changed)
    tables.replace_years(updated, winners_table)


def revision_stream_upsert(spark: SparkSession, source: str, panel_table: str, winners_table: str,
                           areas: DataFrame, checkpoint: str, max_files_per_trigger: int | None = None,
                           spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Stream every available correction into the panel table, then stop."""
    reader = spark.readStream.schema(REVISIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(tables.stream_source(spark, source))
    query = (stream.writeStream
             .foreachBatch(lambda df, _id: apply_revision_batch(df, panel_table, winners_table, areas, spec))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    df = tables.read_years(spark, panel_table, CLEAN_SCHEMA)
    return df.select(*CLEAN_SCHEMA.fieldNames())
