"""Source tables: declared schemas, typed readers, parent scans and validated loads."""
