"""Dataset-specific reports, models and jobs.

Each dataset package has the same modules:

* ``reports`` and ``models`` transform DataFrames or fit models on them;
* ``jobs`` connects them to CSV directories, topics and output directories;
* ``queries`` runs them against a directory of Parquet tables;
* ``duckdb_sql`` defines equivalent DuckDB queries used as references in tests.
"""
