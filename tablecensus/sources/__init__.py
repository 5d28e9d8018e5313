"""Where tables come from: folders of Parquet files, Spark's catalog, JDBC
databases, a source database's column listing, and staged catalog files."""

from tablecensus.sources.tables import CatalogTables, FolderTables, MissingTableError, ParquetFolder, TableResolver

__all__ = ["CatalogTables", "FolderTables", "MissingTableError", "ParquetFolder", "TableResolver"]
