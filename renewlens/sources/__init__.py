"""Reading billing logs and storing derived tables."""

from renewlens.sources.logs import LogPaths, read_late_log, read_log, read_logs
from renewlens.sources.store import TableStore, storage_root

__all__ = ["LogPaths", "read_late_log", "read_log", "read_logs", "TableStore", "storage_root"]
