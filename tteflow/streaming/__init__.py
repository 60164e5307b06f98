"""Incremental jobs that keep study tables current as new rows arrive."""
