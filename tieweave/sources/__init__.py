"""Sources and sinks: dataset folders, message topics, databases, the catalog and output tables."""
