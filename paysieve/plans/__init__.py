"""Predefined queries over a directory containing the standard tables (see ``paysieve.schemas``).

Every query takes ``(spark, data_dir)``. Queries that write output also take ``out_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent
DuckDB SQL, which the tests use as the reference implementation.
"""
