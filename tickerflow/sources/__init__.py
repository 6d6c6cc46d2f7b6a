"""Table scans, file parsing and result sinks."""
