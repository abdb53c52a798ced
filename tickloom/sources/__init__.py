"""Typed raw tables, landed payloads and the readers / writers for them."""

from tickloom.sources.schemas import SCHEMAS
from tickloom.sources.tables import publish, read_table, table_path

__all__ = ["SCHEMAS", "publish", "read_table", "table_path"]
