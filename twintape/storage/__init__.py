"""Storage layer: scratch space, atomically published outputs, Parquet tables and CSV files."""
