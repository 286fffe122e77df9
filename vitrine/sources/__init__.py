"""Reading landed inputs and reading, writing and registering tables."""

from vitrine.sources.landing import MissingColumnsError, Sources, read_landing_csv, require_columns
from vitrine.sources.tables import (
    append_table,
    read_table,
    register_table,
    replace_table,
    sync_partitions,
)
from vitrine.sources.workspace import new_run_dir, shared_dir

__all__ = [
    "MissingColumnsError",
    "Sources",
    "require_columns",
    "read_landing_csv",
    "append_table",
    "read_table",
    "register_table",
    "replace_table",
    "sync_partitions",
    "new_run_dir",
    "shared_dir",
]
