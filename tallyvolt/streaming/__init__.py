"""Jobs that write streaming DataFrames to tables with exactly-once semantics."""
