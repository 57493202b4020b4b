"""Clustering features: each entity's mean area share per level, standardised."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevpanel.spec import DEFAULT_SPEC, PanelSpec


def feature_matrix(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                   levels: Sequence[str] | None = None, key: str | list[str] | None = None) -> DataFrame:
    """One row per entity (or other ``key``) with its mean area share at each listed level.

    ``rows`` are the non-baseline rows. Rows at other level strings add no
    feature value but still make the entity appear, with NULL features. The
    pivot is a conditional average per listed level, computed in one
    aggregate.
    """
    chosen = list(levels) if levels is not None else list(spec.drought_levels)
    key = key or spec.entity
    lvl = F.col(spec.level)
    return rows.groupBy(key).agg(
        *[F.avg(F.when(lvl == name, F.col(spec.share))).alias(spec.feature_name(name))
          for name in chosen])


@dataclass(frozen=True)
class Scaler:
    """Fitted standardisation: per-feature mean and sample standard deviation."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float | None, ...]
    fill: float | None = None

    def transform(self, df: DataFrame, keep: Sequence[str] = (), prefix: str = "z_") -> DataFrame:
        """``prefix + column`` = (value - mean) / std, or 0 where std is 0 or undefined."""
        out = []
        for c, m, s in zip(self.columns, self.means, self.stds):
            x = F.col(c) if self.fill is None else F.coalesce(F.col(c), F.lit(self.fill))
            if s is None or s == 0 or s != s:
                z = F.lit(0.0)
            else:
                z = (x - F.lit(m)) / F.lit(s)
            out.append(z.cast("double").alias(prefix + c))
        return df.select(*[F.col(k) for k in keep], *out)


def fit_scaler(features: DataFrame, columns: Sequence[str], fill: float | None = None) -> Scaler:
    """Fit means and sample standard deviations in one aggregate.

    A NULL feature is an error unless ``fill`` is given. Only two numbers per
    feature reach the driver.
    """
    cols = list(columns)
    vals = [F.col(c) if fill is None else F.coalesce(F.col(c), F.lit(fill)) for c in cols]
    row = features.agg(
        *[F.count_if(v.isNull()).alias(f"__null{i}") for i, v in enumerate(vals)],
        *[F.avg(v).alias(f"__mean{i}") for i, v in enumerate(vals)],
        *[F.stddev_samp(v).alias(f"__std{i}") for i, v in enumerate(vals)],
    ).collect()[0]
    bad = [c for i, c in enumerate(cols) if row[f"__null{i}"]]
    if bad:
        raise ValueError(f"NULL feature values in {bad}; pass a fill value to replace them")
    return Scaler(tuple(cols), tuple(row[f"__mean{i}"] or 0.0 for i in range(len(cols))),
                  tuple(row[f"__std{i}"] for i in range(len(cols))), fill)


def standardize(features: DataFrame, columns: Sequence[str], key: str,
                fill: float | None = None) -> DataFrame:
    """Entity key plus ``z_<feature>`` for each column."""
    return fit_scaler(features, columns, fill).transform(features, keep=[key])


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features",
                      as_array: bool = False, handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns into one ML vector column, in the given order.

    A NULL value raises by default (``handle_invalid="error"``), as in Spark
    ML; ``as_array=True`` returns ``array<double>`` for tables that leave
    Spark.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    out = VectorAssembler(inputCols=list(columns), outputCol=output,
                          handleInvalid=handle_invalid).transform(df)
    if as_array:
        out = out.withColumn(output, vector_to_array(F.col(output)))
    return out
