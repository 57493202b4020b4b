"""Profiling, validation and consistency checks of the panel.

Each check is an aggregate that Spark computes in parallel and combines per
partition before shuffling; results are small report tables. Nothing is
counted on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.functions.dates import parse_date_key, valid_date_key
from sevpanel.functions.levels import levels_in
from sevpanel.functions.ordering import with_position
from sevpanel.functions.ranges import exact_columns, in_ranges
from sevpanel.session import materialize
from sevpanel.spec import DEFAULT_SPEC, PanelSpec


def _distinct_count(cols: Sequence[str]):
    """Count of distinct value combinations, NULL counting as a value."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def count_keys(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, distinct (area, stored week key) pairs and distinct areas.

    One scan: rows are first counted per (area, week key), which Spark does
    per partition before the shuffle, and the three figures come from that.
    """
    pairs = raw.groupBy(spec.entity, spec.date_key).agg(F.count(F.lit(1)).alias("__n"))
    return pairs.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_area_weeks"),
        _distinct_count([spec.entity]).alias("n_areas"),
    )


def null_counts(parsed: DataFrame) -> DataFrame:
    """NULLs per column, in one aggregate, as (``column_name``, ``n_null``)."""
    counts = parsed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in parsed.columns])
    return counts.unpivot([], parsed.columns, "column_name", "n_null")


def describe_measures(parsed: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                      measures: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each measure."""
    cols = list(measures or spec.measures)
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    one = parsed.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                 F.col(f"{c}__min").cast("double").alias("min"),
                 F.col(f"{c}__max").cast("double").alias("max"))
        for c in cols
    ])
    return one.select(F.inline(rows))


def duplicate_report(prepared: DataFrame) -> DataFrame:
    """Rows before and after keeping each fully identical row once."""
    grouped = in_ranges(prepared, exact_columns(prepared)).groupBy(*prepared.columns).agg(F.count(F.lit(1)).alias("__n"))
    return grouped.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Each value of ``col`` (NULL included) with its row count and sorted position."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    return with_position(counts, [F.col(col).asc_nulls_last()])


def distinct_levels(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each level string present, NULL included, with its row count."""
    return clean.groupBy(spec.level).agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_entities(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct entities with their place in ascending order."""
    ids = clean.select(spec.entity).distinct()
    return with_position(ids, [F.col(spec.entity).asc_nulls_last()])


def date_coverage(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """First and last date and the number of distinct dates; NULLs ignored."""
    d = F.col(spec.date)
    return clean.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"),
                     F.count_distinct(d).alias("n_dates"))


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int"))


def approx_entity_count(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                        rsd: float = 0.02) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct areas per state.

    The sketch keeps a fixed-size register per state and partition, so a state
    with a third of all rows costs no more memory than a small one.
    """
    return raw.groupBy(spec.state).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(spec.entity, rsd).alias("approx_areas"),
    )


def share_sum_check(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                    expected_rows: int | None = None, total: float = 100.0,
                    tolerance: float = 0.1) -> DataFrame:
    """(entity, date) pairs whose level rows are not complete or do not add up."""
    n_levels = expected_rows if expected_rows is not None else len(spec.levels)
    sums = clean.filter(F.col(spec.date).isNotNull()).groupBy(spec.entity, spec.date).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(spec.share).alias("sum_area_pct"),
        F.sum(spec.pop_share).alias("sum_pop_pct"),
    )
    def off(c):
        return c.isNull() | (F.abs(c - F.lit(total)) > tolerance)

    return sums.filter((F.col("n_rows") != n_levels) | off(F.col("sum_area_pct"))
                       | off(F.col("sum_pop_pct")))


def incomplete_level_sets(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(entity, date) pairs lacking a row for one or more levels, in level order."""
    lvl = F.col(spec.level)
    flags = [F.max(F.when(lvl == name, F.lit(1)).otherwise(F.lit(0))).alias(f"__has{i}")
             for i, name in enumerate(spec.levels)]
    grouped = clean.filter(F.col(spec.date).isNotNull()).groupBy(spec.entity, spec.date).agg(*flags)
    missing = F.filter(
        F.array(*[F.when(F.col(f"__has{i}") == 0, F.lit(name)) for i, name in enumerate(spec.levels)]),
        lambda x: x.isNotNull(),
    )
    out = grouped.select(spec.entity, spec.date, missing.alias("missing_levels"))
    out = out.filter(F.size("missing_levels") > 0)
    return out.select(spec.entity, spec.date,
                      (F.lit(len(spec.levels)) - F.size("missing_levels")).cast("int").alias("n_present"),
                      "missing_levels")


def conflicting_keys(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(entity, date, level) keys that keep several clean rows."""
    keys = [spec.date, spec.entity, spec.level]
    return (
        in_ranges(clean.select(*keys, spec.share), keys).groupBy(spec.entity, spec.date, spec.level)
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_distinct(spec.share).alias("n_area_pct_values"))
        .filter(F.col("n_rows") > 1)
    )


def missing_weeks(clean: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Calendar dates on which an area reported nothing, between its first and last report.

    The calendar is the set of dates present anywhere in the panel, numbered
    in order. Each area's present dates are numbered through an equi-join
    with it; a jump between consecutive numbers marks the missing ones, which
    are mapped back to dates by another equi-join. No range join and no
    per-area list of dates is built. The calendar is bounded by the time
    span (about 52 rows a year), and is broadcast after a size check.
    """
    dated = clean.filter(F.col(spec.date).isNotNull()).select(spec.entity, spec.date).distinct()
    calendar = dated.select(spec.date).distinct()
    calendar = with_position(calendar, [F.col(spec.date).asc()], "__idx")
    numbered = dated.join(calendar, spec.date)
    prev = F.lag("__idx").over(Window.partitionBy(spec.entity).orderBy("__idx"))
    gaps = numbered.withColumn("__prev", prev).filter(F.col("__idx") - F.col("__prev") > 1)
    holes = gaps.select(
        spec.entity,
        F.explode(F.sequence(F.col("__prev") + 1, F.col("__idx") - 1)).alias("__idx"),
    )
    return holes.join(calendar, "__idx").select(spec.entity, F.col(spec.date).alias("missing_date"))


def area_reference_check(clean: DataFrame, areas: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Panel (area, state) pairs whose area is unknown or registered in another state."""
    pairs = clean.groupBy(spec.entity, spec.state).agg(F.count(F.lit(1)).alias("n_rows"))
    register = areas.select(F.col(spec.entity), F.col(spec.state).alias("__reg_state"))
    joined = pairs.join(register, spec.entity, "left")
    problem = (F.when(F.col("__reg_state").isNull(), F.lit("unknown_area"))
               .when(~F.col(spec.state).eqNullSafe(F.col("__reg_state")), F.lit("state_mismatch")))
    return (joined.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select(spec.entity, spec.state, "problem", "n_rows"))


def reconcile_counts(raw: DataFrame, wide: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                     measures: Sequence[str] | None = None) -> DataFrame:
    """Distinct (week, area) keys of the long panel against each companion's row count.

    Only counts are compared. Both tables go through one aggregate over their
    union, so there is no join and a measure with no rows reports 0.
    """
    names = list(measures or spec.measures)
    long_keys = raw.select(F.lit(True).alias("__long"), F.col(spec.entity), F.col(spec.date_key),
                           F.lit(None).cast("string").alias("measure"))
    wide_rows = wide.select(F.lit(False).alias("__long"), F.lit(None).cast("long").alias(spec.entity),
                            F.lit(None).cast("int").alias(spec.date_key), F.col("measure"))
    both = long_keys.unionByName(wide_rows)
    key = F.when(F.col("__long"), F.struct(spec.date_key, spec.entity))
    one = both.agg(F.count_distinct(key).alias("expected"),
                   *[F.count_if(~F.col("__long") & (F.col("measure") == m)).alias(f"__a{i}")
                     for i, m in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(m).alias("companion"), F.col("expected"),
                              F.col(f"__a{i}").alias("actual")) for i, m in enumerate(names)])
    return one.select(F.inline(rows)).withColumn("ok", F.col("expected") == F.col("actual"))


def companion_key_reconcile(raw: DataFrame, wide: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                            measures: Sequence[str] | None = None) -> DataFrame:
    """(measure, area, week) keys found in only one of the long panel and a companion."""
    names = list(measures or spec.measures)
    keys = [spec.date_key, spec.entity]
    long_keys = raw.select(*keys, F.lit(None).cast("string").alias("measure"))
    wide_keys = wide.filter(F.col("measure").isin(names)).select(*keys, "measure")
    found = in_ranges(long_keys.unionByName(wide_keys), keys).groupBy(*keys).agg(
        (F.count_if(F.col("measure").isNull()) > 0).alias("__long"),
        *[(F.count_if(F.col("measure") == m) > 0).alias(f"__wide{i}") for i, m in enumerate(names)])
    comparable = F.col(spec.date_key).isNotNull() & F.col(spec.entity).isNotNull()  # NULL equals no key
    sides = []
    for i, m in enumerate(names):
        in_long, in_wide = F.col("__long"), F.col(f"__wide{i}")
        sides += [F.struct(F.lit(m).alias("measure"), F.when(here & ~(there & comparable), F.lit(side)).alias("side"))
                  for here, there, side in ((in_long, in_wide, "long_only"), (in_wide, in_long, "wide_only"))]
    return (found.select(*keys, F.inline(F.array(*sides))).filter(F.col("side").isNotNull())
            .select("measure", spec.entity, spec.date_key, "side"))


def _wide_cell(spec: PanelSpec):
    """The companion value for a long row's level: ``lvl_none`` for None, ``lvl_d0`` for D0..."""
    lvl = F.col(spec.level)
    expr = None
    for name in spec.levels:
        cell = F.col(f"lvl_{name.lower()}")
        expr = F.when(lvl == name, cell) if expr is None else expr.when(lvl == name, cell)
    return expr


def _long_cell(spec: PanelSpec):
    """The long row's value of the measure a companion row names."""
    expr = None
    for m in spec.measures:
        cond = F.col("measure") == m
        expr = F.when(cond, F.col(m)) if expr is None else expr.when(cond, F.col(m))
    return expr


def companion_value_check(raw: DataFrame, wide: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                          rel_tol: float = 1e-4) -> DataFrame:
    """Cells where a companion disagrees with the long panel's raw value.

    Each side is reduced to the distinct rows of every (area, week key),
    combined per partition before its only shuffle, so repeated rows cannot
    multiply and the join moves nothing again. Long rows then meet the
    companion rows of their area and week, one per measure,
    and the long column named by the measure is compared with the companion
    cell of the row's level. Values differing by more than ``rel_tol`` times
    max(1, |companion value|) are reported once each.
    """
    key = [spec.entity, spec.date_key]
    long_rows = (raw.filter(levels_in(F.col(spec.level), spec.levels)).groupBy(*key)
                 .agg(F.collect_set(F.struct(spec.level, *spec.measures)).alias("__long")))
    lvl_cols = [f"lvl_{name.lower()}" for name in spec.levels]
    wide_rows = (wide.filter(F.col("measure").isin(list(spec.measures))).groupBy(*key)
                 .agg(F.collect_set(F.struct("measure", *lvl_cols)).alias("__wide")))
    joined = long_rows.join(wide_rows, key).select(*key, "__wide", F.inline("__long")).select(
        *key, spec.level, *spec.measures, F.inline("__wide"))
    out = joined.select("measure", spec.entity, spec.date_key, spec.level,
                        _long_cell(spec).alias("long_value"), _wide_cell(spec).alias("wide_value"))
    lv, wv = F.col("long_value"), F.col("wide_value")
    differs = F.abs(lv - wv) > F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(wv))
    return out.filter(lv.isNotNull() & wv.isNotNull() & differs).distinct()


def companions_to_long(wide: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Six rows per companion row, one per level, with the week key parsed."""
    cells = F.array(*[
        F.struct(F.lit(name).alias(spec.level), F.col(f"lvl_{name.lower()}").alias("value"))
        for name in spec.levels
    ])
    return wide.select(
        "measure", spec.entity, spec.state,
        parse_date_key(F.col(spec.date_key), spec.date_format).alias(spec.date),
        F.inline(cells),
    )


def raw_panel_audit(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One report row per check on the raw panel: sizes, keys, NULLs, bad values.

    The raw rows are read once and grouped by the cleaned row plus the stored
    week key, counting copies and the NULLs of the dropped columns on the way,
    in tasks of a bounded number of rows. The grouped table is
    fixed in the checkpoint folder (this runs a job when the report is built)
    and every check is an aggregate over it; only the (area, week key) pairs
    need a second, pre-aggregated shuffle.
    """
    key = F.col(spec.date_key)
    pop = F.col(spec.pop_share)
    capped = F.when(pop > spec.cap, F.lit(float(spec.cap))).otherwise(pop).cast("double")
    cols = [spec.entity, spec.state, spec.date_key, spec.level, spec.share, "area_total", "__pop", "pop_total"]
    dropped = [c for c in raw.columns if c not in cols and c != spec.pop_share]
    rows = raw.select(*[F.col(c) for c in cols if c != "__pop"], capped.alias("__pop"),
                      F.col(spec.pop_share).alias("__raw_pop"), *dropped)
    groups = in_ranges(rows, [spec.date_key, spec.entity, spec.level, spec.state]).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("__raw_pop").isNull()).alias("__null_pop"),
        F.count_if(F.col("__raw_pop") > spec.cap).alias("__over"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in dropped],
    )
    groups = materialize(groups)
    n = F.col("__n")
    valid = F.coalesce(valid_date_key(key, spec.date_format), F.lit(False))
    known_level = F.coalesce(levels_in(F.col(spec.level), spec.levels), F.lit(False))

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    null_checks = []
    for c in raw.columns:
        if c == spec.pop_share:
            null_checks.append(F.sum("__null_pop").alias(f"null_{c}"))
        elif c in dropped:
            null_checks.append(F.sum(f"__null_{c}").alias(f"null_{c}"))
        else:
            null_checks.append(rows_where(F.col(c).isNull()).alias(f"null_{c}"))
    # A cleaned row is a group with a valid week; groups with a malformed week
    # differ only in that key and collapse into one clean row per remaining value.
    row_checks = groups.agg(
        F.sum(n).alias("rows"),
        *null_checks,
        rows_where(~valid).alias("bad_dates"),
        F.sum("__over").alias("pop_pct_over_100"),
        _distinct_count([spec.level]).alias("levels"),
        rows_where(~known_level).alias("unknown_level_rows"),
        F.count_if(valid).alias("__clean_valid"),
    )
    bad_rows = groups.filter(~valid).select(*[c for c in cols if c != spec.date_key]).distinct()
    clean_bad = bad_rows.agg(F.count(F.lit(1)).alias("__clean_bad"))
    pairs = groups.groupBy(spec.entity, spec.date_key).agg(F.count(F.lit(1)).alias("__g"))
    good_key = F.when(valid, key)
    key_checks = pairs.agg(
        F.count(F.lit(1)).alias("area_weeks"),
        _distinct_count([spec.entity]).alias("areas"),
        F.min(good_key).alias("first_date"),
        F.max(good_key).alias("last_date"),
        F.count_distinct(good_key).alias("dates"),
    )
    # Each side is one row, so the grouped table is read once for each of the three.
    one = row_checks.crossJoin(key_checks).crossJoin(clean_bad).withColumns({
        "columns": F.lit(len(raw.columns)),
        "duplicates_removed": F.coalesce("rows", F.lit(0)) - F.col("__clean_valid") - F.col("__clean_bad")})
    checks = [c for c in one.columns if not c.startswith("__")]
    return one.select(*[F.col(c).cast("long").alias(c) for c in checks]).unpivot([], checks, "check", "value")


def null_counts_from_audit(audit: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """NULLs per column of the parsed panel, read off a raw panel audit.

    Parsing only changes the week key, and a parsed week is NULL exactly when
    the stored key is missing or malformed (the audit's ``bad_dates``).
    """
    checks = {c: f"null_{c}" for c in (spec.entity, spec.state, spec.level, *spec.measures)}
    checks[spec.date] = "bad_dates"
    source = None
    for column, check in checks.items():
        cond = F.col("check") == check
        source = F.when(cond, F.lit(column)) if source is None else source.when(cond, F.lit(column))
    return audit.select(source.alias("column_name"), F.col("value").alias("n_null")).filter(
        F.col("column_name").isNotNull())


def duplicate_report_from_audit(audit: DataFrame) -> DataFrame:
    """Rows before and after deduplication, read off a raw panel audit."""
    def value(name):
        return F.max(F.when(F.col("check") == name, F.col("value")))

    return audit.agg(value("rows").alias("rows_before"),
                     (value("rows") - value("duplicates_removed")).alias("rows_after"),
                     value("duplicates_removed").alias("removed"))
