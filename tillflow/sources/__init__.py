"""Data sources and sinks: files, topics, Parquet tables and relational databases."""
