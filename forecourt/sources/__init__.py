"""Data sources and storage: CSV deliveries, databases, bronze batches and Parquet tables."""
