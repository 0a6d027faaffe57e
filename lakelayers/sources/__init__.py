"""Data sources for products: message topics, external Parquet data and landed JSON."""
