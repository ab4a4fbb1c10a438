"""Readers for source tables and landing files, and the versioned table store."""

from claimscope.sources.landing import list_landing_folder, read_landing_lines, with_targets
from claimscope.sources.store import TableStore
from claimscope.sources.tables import (
    AUDIT_TABLES,
    LOAD_TARGETS,
    RAW_COLUMNS,
    Tables,
    read_table,
    table_path,
)
from claimscope.sources.workspace import ensure_checkpoint_dir, new_run_dir, workspace_root

__all__ = [
    "AUDIT_TABLES",
    "LOAD_TARGETS",
    "RAW_COLUMNS",
    "TableStore",
    "Tables",
    "ensure_checkpoint_dir",
    "list_landing_folder",
    "new_run_dir",
    "read_landing_lines",
    "read_table",
    "table_path",
    "with_targets",
    "workspace_root",
]
