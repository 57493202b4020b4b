"""Severity panel analytics on Spark.

A severity panel records, for each monitored area and week, the share of the
area (and of its population) that falls in each of several ordered levels.
This package loads, audits and cleans such panels, summarises them, builds a
weighted severity index and groups areas by profile with k-means.

Every operator is a plain function from DataFrame to DataFrame built on
Spark SQL expressions and ``pyspark.ml``; nothing is collected to the driver
except model-sized values (cluster centres, scaling statistics, partition
counts).
"""

from sevpanel.spec import DEFAULT_SPEC, PanelSpec

__all__ = ["DEFAULT_SPEC", "PanelSpec"]
