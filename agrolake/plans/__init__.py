"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A job reads the landed tables of the folder, runs the operators and, when
it writes tables, writes them under a fresh folder of the shared work root
and returns what it reads back. Reference SQL for DuckDB sits beside the
jobs whose result SQL can state.
"""
