"""Sources and sinks: typed table reads, lists, documents and stored tables."""
