"""Scans: the source tables as Parquet, delimited text files, SQL and stored tables."""
