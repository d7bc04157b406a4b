"""Built-in queries over a data directory that contains one ``<table>.parquet`` per input table.

Each query is a function of ``(spark, data_dir)`` that runs the library's jobs on those tables and writes any side
output to the application's scratch directory. Queries that can be expressed in SQL have a reference ``.sql`` file of
the same name in their package. The files use DuckDB's dialect, and the tests compare each query with its reference.
"""
