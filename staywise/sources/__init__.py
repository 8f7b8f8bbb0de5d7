"""Readers and writers: typed log tables, raw log lines, score files and id lists."""

from staywise.sources.tables import Logs, read_logs, read_table, SCHEMAS

__all__ = ["Logs", "read_logs", "read_table", "SCHEMAS"]
