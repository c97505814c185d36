"""Writers: files, catalog tables, JDBC and message topics."""
