"""Readers and writers: declared-schema table scans, CSV sources and sinks."""
