"""Standard reports and jobs, configured to run against a directory of tables.

Each is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write do so in
a `Sandbox` and return the written data. Where a result can be expressed in plain SQL, a DuckDB
reference query is defined next to the function, and the tests check that their results match.
"""
