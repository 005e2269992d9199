"""Sinks and persisted state: scratch folders, partitioned output, CSV and upsertable tables."""
