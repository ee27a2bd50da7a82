"""Regional labour statistics on Spark: panels, shock and recovery scores, forecasts and data quality checks."""

from labourtide.settings import DEFAULTS, Settings
from labourtide.sources.warehouse import Warehouse

__all__ = ["DEFAULTS", "Settings", "Warehouse"]
