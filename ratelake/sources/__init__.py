"""Readers and writers: input tables, document formats, lake tables and the catalog."""
