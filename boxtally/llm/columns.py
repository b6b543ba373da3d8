"""Helpers for safely referencing caller-supplied columns with arbitrary names and contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its exact name, treating dots and backticks as literal characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_valid_utf8(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names, prefixed with enough underscores to avoid collisions in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]
