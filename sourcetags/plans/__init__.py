"""Ready-made jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Each module also carries DuckDB SQL constants that state, in plain SQL over the same
tables, what its jobs return; the test suite runs both and compares them.
"""
