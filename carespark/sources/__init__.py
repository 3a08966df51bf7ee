"""Table sources and sinks: declared-schema reads and snapshot writes."""
