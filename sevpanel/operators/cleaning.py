"""Projections, filters and cleaning of the raw panel.

Cleaning runs in a fixed order: drop the unused columns, parse the week key,
cap the population share, and only then remove fully identical rows. Rows
that differ only in a dropped column or only above the cap therefore
collapse into one, while rows with the same key and other measures stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevpanel.functions.dates import parse_date_key, valid_date_key
from sevpanel.functions.levels import is_baseline_excluded, level_weight, levels_in
from sevpanel.functions.dates import valid_date_key, year_month_label
from sevpanel.functions.ranges import exact_columns, in_ranges
from sevpanel.spec import DEFAULT_SPEC, PanelSpec


def drop_columns(df: DataFrame, cols: Sequence[str] | None = None,
                 spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Remove the constant format code and the validity dates (or ``cols``)."""
    return df.drop(*(cols if cols is not None else spec.unused))


def parse_dates(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, strict: bool = False) -> DataFrame:
    """Replace the integer week key by a date column in the same place.

    Lenient parsing gives NULL for a malformed key. Strict parsing looks for
    malformed keys first and raises ``ValueError`` before it returns anything,
    whatever is done with the result.
    """
    if strict:
        key = F.col(spec.date_key)
        wrong = df.filter(key.isNotNull() & ~valid_date_key(key, spec.date_format)).select(key).take(1)
        if wrong:
            raise ValueError(f"malformed date key: {wrong[0][0]}")
    parsed = parse_date_key(F.col(spec.date_key), spec.date_format, strict)
    cols = [parsed.alias(spec.date) if c == spec.date_key else F.col(c) for c in df.columns]
    return df.select(*cols)


def cap_upper(df: DataFrame, col: str, limit: float = 100.0) -> DataFrame:
    """Replace values above ``limit`` by ``limit``; NULL stays NULL.

    ``least(c, limit)`` would not do: it skips NULLs and so would turn a
    missing value into the limit.
    """
    c = F.col(col)
    capped = F.when(c > F.lit(limit), F.lit(float(limit))).otherwise(c).cast("double")
    return df.withColumn(col, capped)


def dedupe_rows(df: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """Keep each fully identical row once; NULL equals NULL.

    The rows are dealt by ranges of their columns, those in ``first`` ahead of
    the others, so every task compares a bounded number of rows. A stream's
    rows are compared in its state instead.
    """
    keys = exact_columns(df, first)
    return (df if df.isStreaming or not keys else in_ranges(df, keys)).dropDuplicates()


def clean_rows(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC, strict: bool = False) -> DataFrame:
    """Drop unused columns, parse dates, cap the population share; repeated rows stay."""
    out = drop_columns(raw, spec=spec)
    out = parse_dates(out, spec, strict)
    out = cap_upper(out, spec.pop_share, spec.cap)
    return out.select(*spec.clean_columns)


def clean_panel(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC, strict: bool = False) -> DataFrame:
    """The cleaned rows of the raw panel, each once."""
    return dedupe_rows(clean_rows(raw, spec, strict), [spec.date, spec.entity])


def drop_baseline(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Keep rows whose level is neither NULL nor the baseline.

    Unknown strings such as ``'D9'`` or ``' D1'`` are kept.
    """
    return df.filter(is_baseline_excluded(F.col(spec.level), spec))


def filter_levels(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                  levels: Iterable[str] | None = None) -> DataFrame:
    """Keep rows whose level exactly equals a listed level (``D0``-``D4`` by default)."""
    chosen = list(levels) if levels is not None else list(spec.drought_levels)
    return df.filter(levels_in(F.col(spec.level), chosen))


def period_of(date: Column, split_year: int) -> Column:
    """``'early'`` up to and including the split year, ``'late'`` after it."""
    year = F.year(date)
    return F.when(year <= split_year, F.lit("early")).when(year > split_year, F.lit("late"))


def split_periods(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                  split_year: int | None = None) -> DataFrame:
    """Tag rows as early or late around the split year; NULL dates get NULL."""
    year = spec.split_year if split_year is None else split_year
    return df.withColumn("period", period_of(F.col(spec.date), year))


def with_level_weight(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Attach the level's index weight, NULL for NULL or unknown levels."""
    return df.withColumn("weight", level_weight(F.col(spec.level), spec))


def with_calendar(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Attach year, month and the zero-padded ``YYYY-MM`` label."""
    d = F.col(spec.date)
    return (
        df.withColumn("year", F.year(d).cast("int"))
        .withColumn("month", F.month(d).cast("int"))
        .withColumn("year_month", year_month_label(F.col("year"), F.col("month")))
    )


def row_draw(df: DataFrame, seed: int) -> Column:
    """A pseudo-random number in [0, 1) computed from the row's values and a seed.

    Unlike a per-partition random generator, it gives a row the same number
    whichever partition or position it is in, so a partition recomputed
    after a lost executor selects exactly the same rows. Rows must be
    distinct, as clean-panel rows are; identical rows get identical draws.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2 ** 63)))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Sample without replacement: each (distinct) row kept with probability ``fraction``."""
    return df.filter(row_draw(df, seed) < F.lit(fraction))


def stratified_sample(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, fraction: float = 0.1,
                      seed: int = 42, levels: Iterable[str] | None = None) -> DataFrame:
    """Sample ``fraction`` of the rows within each listed level.

    Rows at other levels never appear. Each row is drawn independently from
    its own values (see :func:`row_draw`), so a hot level costs no more than
    its share of the scan and the sample survives recomputation.
    """
    chosen = list(levels) if levels is not None else list(spec.drought_levels)
    rate = None
    for lv in chosen:
        cond = F.col(spec.level) == lv
        rate = F.when(cond, F.lit(fraction)) if rate is None else rate.when(cond, F.lit(fraction))
    return df.filter(levels_in(F.col(spec.level), chosen) & (row_draw(df, seed) < rate))


def sample_exactly(df: DataFrame, n: int, weight: Column | None = None, spec: PanelSpec = DEFAULT_SPEC,
                   seed: int = 42, levels: Iterable[str] | None = None) -> DataFrame:
    """Exactly ``n`` rows of each listed level, or all where there are fewer.

    Rows with a higher ``weight`` are likelier, in proportion while the sample is
    small against its level; those without a positive one are never drawn. Each
    row gets a priority from its own values, and Spark keeps the first ``n`` of
    every level in each task before any row is shuffled.
    """
    chosen = list(levels) if levels is not None else list(spec.drought_levels)
    weight = F.lit(1.0) if weight is None else weight
    wait = F.try_divide(-F.ln(F.greatest(row_draw(df, seed), F.lit(1e-300))), weight)
    rows = df.where(levels_in(F.col(spec.level), chosen) & (weight > 0)).withColumn("__wait", wait)
    place = F.row_number().over(Window.partitionBy(spec.level).orderBy("__wait", *df.columns))
    return rows.withColumn("__place", place).where(F.col("__place") <= n).select(*df.columns)


def invalid_reason(spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """Why a raw row cannot be analysed, or NULL when it can.

    The first applicable reason wins: a malformed week key, a NULL or unknown
    level, a missing area share, an area share outside 0 to 100. A population
    share above 100 is not a reason, since cleaning caps it.
    """
    share = F.col(spec.share)
    return (
        F.when(~F.coalesce(valid_date_key(F.col(spec.date_key), spec.date_format), F.lit(False)),
               F.lit("bad_date"))
        .when(~F.coalesce(levels_in(F.col(spec.level), spec.levels), F.lit(False)),
              F.lit("bad_level"))
        .when(share.isNull(), F.lit("null_area_pct"))
        .when((share < 0) | (share > 100), F.lit("area_pct_range"))
    )


def split_invalid(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid rows, invalid rows with a ``reason`` column)."""
    tagged = raw.withColumn("reason", invalid_reason(spec))
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    invalid = tagged.filter(F.col("reason").isNotNull())
    return valid, invalid
