"""Structured Streaming jobs: line loads, routed appends and running means."""
