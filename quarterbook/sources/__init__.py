"""Readers: declared-schema extracts, workbooks and file listings."""

from quarterbook.sources.inputs import SCHEMAS, Inputs, MissingColumnError, read_table

__all__ = ["SCHEMAS", "Inputs", "MissingColumnError", "read_table"]
