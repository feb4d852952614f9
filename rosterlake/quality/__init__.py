"""Data quality checks. They report issues but never drop rows or fail a build."""
