"""A taxi-trip warehouse on PySpark: landing, cleaning, exact reports and data-quality audits."""

from meterhouse.trips.validity import Limits
from meterhouse.warehouse.layer import LoadError
from meterhouse.warehouse.layout import Warehouse

__all__ = ["Limits", "LoadError", "Warehouse"]
