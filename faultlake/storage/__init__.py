"""Storage layer: Parquet tables, database tables and the shared scratch directory."""
