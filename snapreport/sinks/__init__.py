"""Sinks: the CSV export file, partitioned tables and HTTP delivery."""
