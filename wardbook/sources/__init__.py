"""Reading and writing the hospital model."""

from wardbook.sources.tables import read_model, read_table

__all__ = ["read_model", "read_table"]
