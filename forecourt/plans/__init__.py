"""Batch jobs that write to the warehouse, from file ingestion to building the star schema."""
