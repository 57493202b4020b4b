"""Expressions over the ordered level column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sevpanel.spec import DEFAULT_SPEC, PanelSpec


def level_weight(level: Column, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """The level's index weight; NULL for a NULL level or any other string.

    Strings are compared exactly, so ``' D1'`` or ``'d2'`` get no weight.
    """
    expr = None
    for name, weight in zip(spec.levels, spec.weights):
        cond = level == F.lit(name)
        expr = F.when(cond, F.lit(weight)) if expr is None else expr.when(cond, F.lit(weight))
    return expr.otherwise(F.lit(None).cast("int"))


def levels_in(level: Column, levels: Iterable[str]) -> Column:
    """True when the level equals one of the listed strings exactly.

    A NULL level gives NULL, which a filter treats as false.
    """
    return level.isin(list(levels))


def is_baseline_excluded(level: Column, spec: PanelSpec = DEFAULT_SPEC) -> Column:
    """True for every non-NULL level other than the baseline.

    Unknown strings such as ``'D9'`` or ``' D1'`` stay, unlike :func:`levels_in`.
    """
    return level.isNotNull() & (level != F.lit(spec.baseline))
