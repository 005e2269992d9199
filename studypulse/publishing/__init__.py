"""Publish the report and detail outputs: per-destination tables, CSV exports and run history."""
