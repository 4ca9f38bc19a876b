"""WARC web archives (ISO 28500) as DataFrames with one binary `record` per row.

`files` reads and writes archives; `derivatives` converts responses to metadata and text records.
"""
