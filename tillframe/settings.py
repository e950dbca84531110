"""Job settings, their defaults and TOML loading."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date

SNAPSHOT_DATE = date(2011, 12, 10)

# Source workbook sheets that contain invoice lines.
YEARLY_SHEETS = ("Year 2009-2010", "Year 2010-2011")

# Stock codes for postage, fees, adjustments, tests and vouchers. A trailing * denotes a prefix match.
SERVICE_CODES = (
    "POST",
    "M",
    "BANK CHARGES",
    "D",
    "DOT",
    "CRUK",
    "AMAZONFEE",
    "S",
    "TEST001",
    "TEST002",
    "B",
    "PADS",
    "GIFT_*",
)

SCALERS = ("standard", "robust")


@dataclass(frozen=True)
class CleaningRules:
    """Filters that select product sales from raw lines. Set ``country`` to None to include all countries."""

    country: str | None = "United Kingdom"
    excluded_codes: tuple[str, ...] = SERVICE_CODES
    require_customer: bool = True


@dataclass(frozen=True)
class Clustering:
    """Customer clustering parameters.

    A run has converged when the sum of its squared centroid shifts is at most ``tolerance``.
    """

    k: int = 4
    k_range: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8, 9, 10)
    scaler: str = "standard"
    log_transform: bool = True
    seed: int = 42
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if self.scaler not in SCALERS:
            raise ValueError(
                f"scaler must be one of {', '.join(SCALERS)}, not {self.scaler!r}"
            )
        if min(self.k, self.starts, self.max_iterations, *self.k_range) < 1:
            raise ValueError("k, k_range, starts and max_iterations must be at least 1")


@dataclass(frozen=True)
class RuleThresholds:
    """Minimum thresholds for association rules. Each value is interpreted as an exact decimal literal."""

    min_support: float = 0.02
    min_confidence: float = 0.3
    min_lift: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.min_support <= 1:
            raise ValueError(
                f"min_support must be above 0 and at most 1, not {self.min_support}"
            )
        if not 0 <= self.min_confidence <= 1:
            raise ValueError(
                f"min_confidence must be between 0 and 1, not {self.min_confidence}"
            )


@dataclass(frozen=True)
class WarehousePaths:
    """Warehouse storage paths, on any file system accessible to Spark.

    ``workbooks`` is the input: a directory of .xlsx files, or a Parquet table of uploads whose name ends
    in ``.parquet``. ``streams`` stores the checkpoints and state of the streaming jobs.
    """

    workbooks: str
    bronze: str
    silver: str
    gold: str
    reports: str
    streams: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> WarehousePaths:
        """Build each path as a subdirectory of ``root``, unless it is set in ``overrides``."""
        defaults = {
            name: f"{root.rstrip('/')}/{name}" for name in cls.__dataclass_fields__
        }
        return cls(**(defaults | overrides))


@dataclass(frozen=True)
class Settings:
    """All settings required to rebuild the warehouse."""

    folders: WarehousePaths
    snapshot_date: date = SNAPSHOT_DATE
    sheet_names: tuple[str, ...] = YEARLY_SHEETS
    cleaning: CleaningRules = CleaningRules()
    clustering: Clustering = Clustering()
    basket: RuleThresholds = RuleThresholds()

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load a TOML file laid out like ``settings.example.toml``. Unknown keys are refused."""
        with open(path, "rb") as file:
            config = _list_to_tuple(tomllib.load(file))
        cleaning_config = config.pop("cleaning", {})
        if cleaning_config.get("country") == "*":
            cleaning_config["country"] = None
        return cls(
            folders=WarehousePaths.under(**config.pop("folders", {})),
            cleaning=CleaningRules(**cleaning_config),
            clustering=Clustering(**config.pop("clustering", {})),
            basket=RuleThresholds(**config.pop("basket", {})),
            **config,
        )


def _list_to_tuple(value):
    if isinstance(value, dict):
        return {key: _list_to_tuple(item) for key, item in value.items()}
    return tuple(value) if isinstance(value, list) else value
