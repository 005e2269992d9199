"""Incremental table updates and change detection between loads."""
