"""Column expressions. All are built from native Spark functions."""
