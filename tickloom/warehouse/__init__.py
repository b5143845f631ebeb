"""The warehouse: a folder of partitioned Parquet tables with declared schemas."""

from tickloom.warehouse.catalog import Warehouse
from tickloom.warehouse.table import Table

__all__ = ["Table", "Warehouse"]
