"""Reading, checking and loading the retail sources."""

from basketry.sources.tables import (
    DEMOGRAPHIC_COLUMNS,
    REQUIRED_COLUMNS,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    SourceSchemaError,
    read_table,
    table_path,
)

__all__ = [
    "DEMOGRAPHIC_COLUMNS",
    "REQUIRED_COLUMNS",
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "SourceSchemaError",
    "read_table",
    "table_path",
]
