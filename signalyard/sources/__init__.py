"""Telemetry sources: stored files, saved responses and the live services."""
