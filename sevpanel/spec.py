"""Column roles and constants of a severity panel."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """Names and constants that the operators share.

    The defaults describe the weekly drought monitor panel: six ordered
    levels, ``None`` (no drought) and ``D0`` (abnormally dry) to ``D4``
    (exceptional drought), weighted 0 to 5 in the severity index.
    """

    entity: str = "area_id"
    state: str = "state_abb"
    date_key: str = "map_date"
    date: str = "obs_date"
    level: str = "drought_lvl"
    share: str = "area_pct"
    pop_share: str = "pop_pct"
    measures: tuple[str, ...] = ("area_pct", "area_total", "pop_pct", "pop_total")
    unused: tuple[str, ...] = ("stat_fmt", "valid_start", "valid_end")
    # Drought monitor levels in severity order, and their index weights.
    levels: tuple[str, ...] = ("None", "D0", "D1", "D2", "D3", "D4")
    weights: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
    baseline: str = "None"
    cap: float = 100.0
    split_year: int = 2011
    date_format: str = "yyyyMMdd"

    @property
    def drought_levels(self) -> tuple[str, ...]:
        """The non-baseline levels, ``D0`` to ``D4`` by default."""
        return tuple(lv for lv in self.levels if lv != self.baseline)

    @property
    def weight_of(self) -> dict[str, int]:
        return dict(zip(self.levels, self.weights))

    @staticmethod
    def feature_name(level: str) -> str:
        """Column name used for a level in wide tables: ``D0`` -> ``d0``."""
        return level.lower()

    @property
    def clean_columns(self) -> tuple[str, ...]:
        """Columns of the clean panel, in order."""
        return (self.entity, self.state, self.date, self.level) + self.measures


DEFAULT_SPEC = PanelSpec()

# Cluster names by severity rank, for four and for three clusters.
CLUSTER_NAMES = {
    4: ("Low drought", "Moderate drought", "Moderate-high drought", "Severe drought"),
    3: ("Low drought", "Moderate drought", "Severe drought"),
}
