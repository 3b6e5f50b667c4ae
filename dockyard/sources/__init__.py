"""Readers, the table store and sinks."""
