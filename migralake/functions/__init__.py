"""Column-level helpers built only from native Spark SQL expressions."""
