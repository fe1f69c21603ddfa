"""Data sources and sinks: input tables, published files, Parquet tables, text and JDBC."""
