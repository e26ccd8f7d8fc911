"""Data I/O: declared schemas, file formats, SQL views and tables with atomic incremental writes."""
