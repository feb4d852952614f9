"""Data sources and sinks: raw tables, CSV files and the published table store."""
