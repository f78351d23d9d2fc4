"""Readers for the operations tables and their incoming batches."""

from almoner.sources.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
