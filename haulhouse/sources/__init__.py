"""I/O for Parquet directories, stored tables, relational databases and shared scratch space."""
