"""Column expressions, evaluated inside Spark's JVM with no Python per row."""
