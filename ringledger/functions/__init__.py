"""Column expressions: casts, parsers, hashes and formatters built from Spark's built-in functions."""
