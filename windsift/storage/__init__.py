"""Storage for results and intermediate tables, as Parquet folders on any Hadoop file system."""
