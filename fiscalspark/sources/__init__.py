"""Sources and sinks: declared-schema table scans, JDBC extracts,
JSON change requests, attachments, journal staging and audit writes."""

from fiscalspark.sources.tables import Ledger, read_table, normalize_blanks

__all__ = ["Ledger", "read_table", "normalize_blanks"]
