"""Composed jobs over a warehouse of Parquet base tables."""
