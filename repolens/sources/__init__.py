"""Sources and sinks: stored layers, delivered CSV files and CSV exports."""
