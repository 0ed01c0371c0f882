"""Spark session config overrides for tests."""

from contextlib import contextmanager

from tickloom.operators.sequences import SLICE_ROWS_CONF_KEY
from tickloom.sources.reuse import BROADCAST_MAX_ROWS_KEY

LARGE_INPUT_SETTINGS = {SLICE_ROWS_CONF_KEY: "10", BROADCAST_MAX_ROWS_KEY: "0"}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
