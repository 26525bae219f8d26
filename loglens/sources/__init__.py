"""Table readers, file scans and sinks, and the report database."""
