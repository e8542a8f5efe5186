"""Inputs, page planning and landing, body parsing, and stored tables."""

from stratum.sources import inputs, landing, records, tables

__all__ = ["inputs", "landing", "records", "tables"]
