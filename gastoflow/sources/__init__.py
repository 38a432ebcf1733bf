"""Sources: Raw tables stored as Parquet, CSV exports, and delivered ZIP archives."""
