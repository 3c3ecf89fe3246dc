"""Sources: Parquet tables and relational databases."""
