"""Table loading, chunked snapshot scans, CSV, JDBC and table sinks."""
