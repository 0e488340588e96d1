"""Table definitions and Parquet I/O."""
