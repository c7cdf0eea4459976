"""Schemas, table readers, raw payload parsing and file sinks."""
