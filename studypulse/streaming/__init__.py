"""Streaming jobs that process the hourly loads incrementally and can be stopped and restarted at any point."""
