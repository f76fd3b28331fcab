"""End-to-end Spark jobs.

Every job is a function ``job(spark, data, ...)`` that returns a DataFrame. ``data`` is a directory of
landed tables, or a mapping from table name to location. Jobs that persist results or use models also take
``out_dir``, the workspace directory. It defaults to a new directory under ``spark.checkpoint.dir``,
which exists for the lifetime of the application.

Each job module has a companion ``_sql`` module with reference queries in plain DuckDB SQL. The tests
compare the results of the two.
"""
