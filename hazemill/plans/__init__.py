"""Batch pipelines, one package per domain.

In each package, ``queries`` runs the pipelines on a folder of tables, ``sql`` holds the equivalent
DuckDB queries that tests compare against, and the other modules hold the DataFrame transformations.
Queries that write data take an optional ``output`` path and default to the shared folder.
"""
