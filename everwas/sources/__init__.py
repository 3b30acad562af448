"""Data sources and sinks: catalog tables, file-based tables and text extracts."""
