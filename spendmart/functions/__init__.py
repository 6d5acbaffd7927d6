"""Column expressions built from native Spark functions, avoiding row-at-a-time Python UDFs."""
