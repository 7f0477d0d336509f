"""Readers and writers: raw tables, uploaded files, databases and exports."""

from sparkmart.sources.tables import read_table, TABLE_SCHEMAS

__all__ = ["read_table", "TABLE_SCHEMAS"]
