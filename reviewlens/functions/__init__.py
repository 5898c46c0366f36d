"""Column expressions used across operators. All are built-in Spark SQL expressions."""
