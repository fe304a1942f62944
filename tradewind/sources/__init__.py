"""Reading and writing marketplace tables: Parquet catalog, CSV, loading."""
