"""Reading the event logs, ledger and experiment tables, and writing results."""

from kpiforge.sources.schemas import SCHEMAS
from kpiforge.sources.tables import latest_time, read_csv, read_exports, read_table

__all__ = ["SCHEMAS", "latest_time", "read_csv", "read_exports", "read_table"]
