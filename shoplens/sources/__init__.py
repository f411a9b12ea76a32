"""Sources and sinks: table discovery, ingestion, landing and export."""
