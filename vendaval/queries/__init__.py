"""Entry points that run each job and report on a snapshot, a folder that stores each table as ``<name>.parquet``.

A query takes a SparkSession and the snapshot folder and returns a DataFrame. Jobs that write run in a temporary
warehouse initialized from the snapshot, so the snapshot itself is never modified.

Each module's companion ``<module>_sql`` holds the equivalent DuckDB SQL, and the tests compare their results.
"""
