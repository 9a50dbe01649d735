"""Sources and sinks: stored tables, export CSV files, TSV tables and report files."""
