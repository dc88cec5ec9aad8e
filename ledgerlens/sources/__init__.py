"""Sources: the table folder, uploaded files and the cell table."""

from ledgerlens.sources.tables import AuditTables, register_runs, upload_runs

__all__ = ["AuditTables", "register_runs", "upload_runs"]
