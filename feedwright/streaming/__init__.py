"""Structured Streaming jobs: incremental feed replay and child-record upkeep."""
