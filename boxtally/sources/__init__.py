"""Data sources and sinks: landing files, tables, databases and the statistics service."""
