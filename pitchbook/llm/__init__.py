"""Preparing text for language-model training: scans, deduplication, mixing, formatting and sharding.

Every operator takes a DataFrame and column names, so it works on any table of
texts; the functions named ``*_job`` apply one to a folder of Parquet tables.
"""
