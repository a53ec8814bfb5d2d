"""Column expressions built from native Spark functions, so no rows are processed in Python."""
