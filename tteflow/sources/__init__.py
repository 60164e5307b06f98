"""Typed readers for the raw extracts and CSV hand-over files."""
