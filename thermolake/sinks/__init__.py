"""Idempotent file sinks and sinks for external systems."""
