"""Reading raw files and lookups, and storing results."""

from fareframe.sources.files import file_schemas, list_files, read_by_name, unify_schemas
from fareframe.sources.lookup import read_lookup
from fareframe.sources.storage import (
    publish_partitions,
    publish_table,
    publish_view,
    work_root,
)

__all__ = [
    "file_schemas",
    "list_files",
    "publish_partitions",
    "publish_table",
    "publish_view",
    "read_by_name",
    "read_lookup",
    "unify_schemas",
    "work_root",
]
