"""Temporary Spark SQL config overrides for tests."""

from contextlib import contextmanager


@contextmanager
def sql_settings(spark, settings: dict[str, object]):
    """Override Spark SQL settings and restore them on exit. Keys omit the ``spark.sql.`` prefix."""
    original_settings = {
        name: spark.conf.get(f"spark.sql.{name}", None) for name in settings
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(f"spark.sql.{name}")
            else:
                spark.conf.set(f"spark.sql.{name}", value)
