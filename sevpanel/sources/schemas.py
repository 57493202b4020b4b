"""Declared schemas of the input tables and of the clean panel.

Declaring them avoids a type-inference pass over the input and makes a
changed upstream type fail at read time instead of deep inside a query.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The long panel as delivered: one row per (area, week, level).
RAW_SCHEMA = _schema(
    ("area_id", LongType()),
    ("state_abb", StringType()),
    ("map_date", IntegerType()),
    ("drought_lvl", StringType()),
    ("area_pct", DoubleType()),
    ("area_total", DoubleType()),
    ("pop_pct", DoubleType()),
    ("pop_total", DoubleType()),
    ("stat_fmt", IntegerType()),
    ("valid_start", DateType()),
    ("valid_end", DateType()),
)

# The clean panel: parsed dates, capped population share, no repeated rows.
CLEAN_SCHEMA = _schema(
    ("area_id", LongType()),
    ("state_abb", StringType()),
    ("obs_date", DateType()),
    ("drought_lvl", StringType()),
    ("area_pct", DoubleType()),
    ("area_total", DoubleType()),
    ("pop_pct", DoubleType()),
    ("pop_total", DoubleType()),
)

# The four companion measures, one row per (measure, area, week).
WIDE_SCHEMA = _schema(
    ("measure", StringType()),
    ("area_id", LongType()),
    ("state_abb", StringType()),
    ("map_date", IntegerType()),
    ("lvl_none", DoubleType()),
    ("lvl_d0", DoubleType()),
    ("lvl_d1", DoubleType()),
    ("lvl_d2", DoubleType()),
    ("lvl_d3", DoubleType()),
    ("lvl_d4", DoubleType()),
)

# Late corrections, an append-only feed.
REVISIONS_SCHEMA = _schema(
    ("revision_id", LongType()),
    ("area_id", LongType()),
    ("map_date", IntegerType()),
    ("drought_lvl", StringType()),
    ("area_pct", DoubleType()),
    ("area_total", DoubleType()),
    ("pop_pct", DoubleType()),
    ("pop_total", DoubleType()),
    ("revised_at", TimestampType()),
    ("source", StringType()),
    ("note", StringType()),
)

AREAS_SCHEMA = _schema(
    ("area_id", LongType()),
    ("area_code", StringType()),
    ("area_name", StringType()),
    ("state_abb", StringType()),
    ("land_area_sqmi", DoubleType()),
    ("population", LongType()),
    ("centroid_lat", DoubleType()),
    ("centroid_lon", DoubleType()),
)

STATES_SCHEMA = _schema(
    ("state_abb", StringType()),
    ("state_name", StringType()),
    ("climate_region", StringType()),
)

LEVELS_SCHEMA = _schema(
    ("drought_lvl", StringType()),
    ("weight", IntegerType()),
    ("label", StringType()),
)
