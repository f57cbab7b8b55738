"""Incremental jobs: keyed aggregates merged batch by batch, and Structured Streaming drivers for chartevents."""
