"""Readers and writers: landed feeds, Parquet warehouse tables, CSV and JDBC."""
