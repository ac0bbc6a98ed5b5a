"""Readers for the input tables and for exported CSV files."""

from cohortlens.sources.tables import read_table, SCHEMAS

__all__ = ["read_table", "SCHEMAS"]
