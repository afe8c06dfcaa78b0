"""Readers and writers: project tables, landed CSV batches and the bar store."""

from barlake.sources.tables import read_table

__all__ = ["read_table"]
