"""Whole batch jobs. Each takes a session and a folder of tables (one
``<name>.parquet`` per table) and returns a lazy DataFrame."""
