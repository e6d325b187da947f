"""Readers for landed carrier files and the master tables, and the sinks."""
