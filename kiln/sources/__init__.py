"""Readers and writers: Parquet tables, text, delimited text, edge lists, framed JSON and byte ranges."""
