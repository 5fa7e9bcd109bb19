"""I/O for tables with declared schemas, header-mapped CSV, stored tables and file streams."""
