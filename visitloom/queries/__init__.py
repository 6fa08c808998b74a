"""Predefined queries over a data directory.

Each query takes `(spark, data_dir)` and returns a DataFrame. `data_dir` holds the Parquet tables described in the
README. Queries that write files also take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`.
"""
