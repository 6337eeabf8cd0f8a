"""Storage layer for reading and writing tables."""

from duebook.sources.scratch import materialize, scratch_path
from duebook.sources.tables import (
    Export,
    Overlay,
    Source,
    Table,
    Warehouse,
    open_source,
    read_tables,
)
from duebook.sources.versions import Versions

__all__ = [
    "Export",
    "Overlay",
    "Source",
    "Table",
    "Versions",
    "Warehouse",
    "materialize",
    "open_source",
    "read_tables",
    "scratch_path",
]
