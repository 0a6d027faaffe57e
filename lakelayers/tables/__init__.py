"""Storage backends for layers: Parquet directories, or catalog tables that support MERGE."""
