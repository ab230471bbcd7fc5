"""Predefined queries over a data directory that contains one ``<table>.parquet`` per table.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries expressible in plain SQL have an
equivalent ``*_SQL`` constant in DuckDB's dialect, and the tests compare the results of the two.
"""
