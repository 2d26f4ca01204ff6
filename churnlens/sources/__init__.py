"""Sources and sinks: declared schemas, checked reads, ingest and CSV hand-over."""
