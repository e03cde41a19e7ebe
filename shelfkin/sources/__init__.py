"""Readers and writers for Parquet tables, delimited files and atomically updated folders."""
