"""Writers: exact-round-trip TSV, table replace and append, partitioned Parquet."""
