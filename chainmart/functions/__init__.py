"""Column expressions shared across jobs. All use built-in Spark expressions, with no Python UDFs."""
