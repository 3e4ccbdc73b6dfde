"""The analyses and reports, one function per question.

Each query comes in two forms: a transform from DataFrames (clean trips, the
zone lookup) to a DataFrame, and a ``run_*`` function of (spark, data_dir) that
reads the tables of a data folder and applies it. Where a query's result can be
stated in SQL, a ``*_SQL`` constant beside it gives that statement in DuckDB's
dialect over the raw tables; the tests compare the two.
"""
