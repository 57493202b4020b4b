"""Column expressions and helpers shared by the operators.

All expressions are built from ``pyspark.sql.functions`` so that they run
inside whole-stage code generation; none is a Python UDF.
"""

from sevpanel.functions.dates import parse_date_key, valid_date_key, year_month_label
from sevpanel.functions.levels import is_baseline_excluded, level_weight, levels_in
from sevpanel.functions.ordering import top_n, with_position, with_running_total
from sevpanel.functions.stats import pair_count, pearson

__all__ = [
    "parse_date_key",
    "valid_date_key",
    "year_month_label",
    "is_baseline_excluded",
    "level_weight",
    "levels_in",
    "top_n",
    "with_position",
    "with_running_total",
    "pair_count",
    "pearson",
]
