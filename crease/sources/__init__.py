"""Sources and sinks: raw table reads, the table catalog, landed files."""
