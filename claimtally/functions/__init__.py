"""Column expressions for money, time and text, using only Spark built-in functions."""
