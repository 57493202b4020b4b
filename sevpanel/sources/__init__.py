"""Reading the panel tables with declared schemas, and writing results."""

from sevpanel.sources.schemas import (
    AREAS_SCHEMA,
    CLEAN_SCHEMA,
    LEVELS_SCHEMA,
    RAW_SCHEMA,
    REVISIONS_SCHEMA,
    STATES_SCHEMA,
    WIDE_SCHEMA,
)
from sevpanel.sources.tables import (
    PanelTables,
    read_areas,
    read_companions,
    read_levels,
    read_panel,
    read_revisions,
    read_states,
    read_wide,
)
from sevpanel.sources.sinks import read_result, write_result

__all__ = [
    "AREAS_SCHEMA",
    "CLEAN_SCHEMA",
    "LEVELS_SCHEMA",
    "RAW_SCHEMA",
    "REVISIONS_SCHEMA",
    "STATES_SCHEMA",
    "WIDE_SCHEMA",
    "PanelTables",
    "read_areas",
    "read_companions",
    "read_levels",
    "read_panel",
    "read_revisions",
    "read_states",
    "read_wide",
    "read_result",
    "write_result",
]
