"""Readers and writers: export text folders, Parquet tables, dictionaries, centroids and shards."""
