"""Keyed tables with set-valued columns on Spark.

Prepare tag feeds, merge them into a keyed table (upsert rows, or append to, remove
from or replace a tag set), apply change logs of inserts, updates and deletes, look up
whole id lists in one join, and keep every result as a versioned Parquet snapshot.
"""
