"""Input sources for the data mart: Parquet directories, the Spark catalog, SQL databases and dBase files."""

from tillmart.sources.database import Database
from tillmart.sources.tables import (
    CatalogSchema,
    DbfFiles,
    ParquetFolder,
    Source,
    StoredTable,
    Tables,
    by_system,
)

__all__ = [
    "CatalogSchema",
    "Database",
    "DbfFiles",
    "ParquetFolder",
    "Source",
    "StoredTable",
    "Tables",
    "by_system",
]
