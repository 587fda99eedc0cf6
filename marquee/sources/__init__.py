"""Readers and writers: declared schemas, catalog tables, raw rating lines,
delimited text, JSON documents, movie lines and text sinks."""
