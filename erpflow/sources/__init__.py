"""Readers and writers: source tables, reply documents, outbound files."""
