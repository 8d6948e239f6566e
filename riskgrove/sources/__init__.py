"""Readers and writers: Parquet tables, CSV files, JDBC tables, models and versioned stores."""
