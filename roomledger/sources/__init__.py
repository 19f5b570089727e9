"""Input sources: Parquet datasets, folders of JSON files and SQL databases."""
